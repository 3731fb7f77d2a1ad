-- uses: play_labels
SELECT
    *,
    hour(make_timestamp(request_ts_epoch * 1000000))::INTEGER AS hour_of_day,
    isodow(make_timestamp(request_ts_epoch * 1000000)) >= 6 AS is_weekend
FROM (
    SELECT 'training' AS side, event_id AS row_id, request_ts_epoch FROM play_labels
    UNION ALL
    SELECT 'serving', request_id, request_ts_epoch FROM predict_requests
)
