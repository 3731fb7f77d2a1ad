SELECT
    push_id, track_id, make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
    track_plays_last_1h, track_skips_last_1h
FROM feature_pushes
