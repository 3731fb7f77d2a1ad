-- uses: utc_plays as events
-- uses: track_snapshots
SELECT * FROM track_snapshots
