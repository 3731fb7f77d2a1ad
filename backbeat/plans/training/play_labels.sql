-- uses: utc_plays
SELECT
    event_id, user_id, track_id, event_timestamp, skipped AS label,
    epoch(date_trunc('second', event_timestamp))::BIGINT AS request_ts_epoch,
    event_timestamp AS probe_time
FROM utc_plays
