-- uses: historical_training_set
SELECT * FROM historical_training_set WHERE label IS NOT NULL AND event_timestamp IS NOT NULL
