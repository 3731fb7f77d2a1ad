-- uses: live_plays
SELECT * EXCLUDE (appended_at) FROM live_plays
