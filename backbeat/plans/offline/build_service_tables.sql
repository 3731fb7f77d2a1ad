-- uses: user_stats_job
-- uses: track_stats_job
-- uses: track_hourly_job
SELECT
    'user_stats' AS view_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_keys,
    min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp,
    coalesce(sum(user_plays_7d), 0)::BIGINT AS plays_sum
FROM user_stats_job
UNION ALL
SELECT
    'track_stats', count(*), count(DISTINCT track_id), min(event_timestamp), max(event_timestamp),
    coalesce(sum(track_lifetime_plays), 0)::BIGINT
FROM track_stats_job
UNION ALL
SELECT
    'track_realtime', count(*), count(DISTINCT track_id), min(event_timestamp), max(event_timestamp),
    coalesce(sum(track_plays_last_1h), 0)::BIGINT
FROM track_hourly_job
