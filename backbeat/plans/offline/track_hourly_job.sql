-- uses: utc_plays as events
-- uses: track_hours
SELECT * FROM track_hours
