-- uses: newest_rows
SELECT * FROM newest_rows
WHERE TIMESTAMP '2024-06-16 20:00:00'
    <= event_timestamp + CASE view_name WHEN 'track_realtime' THEN INTERVAL 2 HOUR ELSE INTERVAL 2 DAY END
