SELECT event_id, count(*) AS n_copies, any_value(broken) AS reasons
FROM (
    SELECT event_id, [reason FOR reason IN [
        CASE WHEN regexp_full_match(user_id, 'u_[0-9]+') IS NOT TRUE THEN 'bad_user' END,
        CASE WHEN regexp_full_match(track_id, 't_[0-9]+') IS NOT TRUE THEN 'bad_track' END,
        CASE WHEN event_timestamp IS NULL THEN 'no_time' END,
        CASE WHEN skipped IS NULL THEN 'no_label' END,
        CASE WHEN track_len_ms IS NULL OR track_len_ms <= 0 THEN 'bad_length' END,
        CASE WHEN played_ms IS NULL OR played_ms < 0 OR played_ms > track_len_ms THEN 'bad_played' END,
        CASE WHEN device IS NULL OR device NOT IN ('android', 'ios') THEN 'bad_device' END
    ] IF reason IS NOT NULL] AS broken
    FROM plays
)
WHERE len(broken) > 0
GROUP BY event_id
