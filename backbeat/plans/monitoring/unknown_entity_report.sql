WITH known AS (
    SELECT 'user' AS entity, user_id AS entity_id FROM offline_user_stats
    UNION
    SELECT 'track', track_id FROM offline_track_stats
),
requested AS (
    SELECT unnest(['user', 'track']) AS entity, unnest([user_id, track_id]) AS entity_id, request_ts_epoch
    FROM predict_requests
)
SELECT
    r.entity, r.entity_id, count(*) AS n_requests,
    min(request_ts_epoch) AS first_epoch, max(request_ts_epoch) AS last_epoch,
    any_value(k.entity_id) AS repaired_id
FROM (SELECT * FROM requested ANTI JOIN known USING (entity, entity_id) WHERE entity_id IS NOT NULL) r
LEFT JOIN known k ON k.entity = r.entity AND k.entity_id = r.entity_id[3:]
    AND starts_with(r.entity_id, CASE r.entity WHEN 'user' THEN 'u_u_' ELSE 't_t_' END)
GROUP BY r.entity, r.entity_id
