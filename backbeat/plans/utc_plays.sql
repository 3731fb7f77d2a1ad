-- The history with times as plain UTC timestamps, whatever the connection's time zone.
SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp) FROM plays
