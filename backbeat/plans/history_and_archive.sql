-- uses: utc_plays
-- uses: live_plays
SELECT * FROM utc_plays UNION ALL BY NAME SELECT * FROM live_plays
