-- uses: utc_plays as events
-- uses: user_snapshots
SELECT * FROM user_snapshots
