WITH records AS (
    SELECT line_id, unnest(regexp_extract(
        line,
        '(?s)request_id=(.*?) user_id=(.*?) track_id=(.*?) ts=(-?\d+) p_skip=(-?\d+(?:[.,]\d+)?)'
            || ' features=\{(.*)\}$',
        ['request_id', 'user_id', 'track_id', 'epoch', 'score', 'pairs']
    ))
    FROM server_log
),
pairs AS (
    SELECT line_id, split_part(pair, '=', 1) AS name, nullif(pair[strpos(pair, '=') + 1:], 'null') AS text
    FROM (SELECT line_id, unnest(string_split(pairs, ', ')) AS pair FROM records)
),
features AS (
    SELECT line_id, map(list(name), list(text)) AS texts
    FROM pairs
    GROUP BY line_id
    HAVING bool_and(text IS NULL OR CASE
        WHEN name = 'is_weekend' THEN text IN ('true', 'false')
        WHEN name IN ('genre', 'hour_of_day')
            THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN name IN ('user_plays_7d', 'track_lifetime_plays', 'track_plays_last_1h', 'track_skips_last_1h')
            THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN name IN ('user_skip_rate_7d', 'user_avg_play_ms', 'track_lifetime_skip_rate', 'tempo')
            THEN regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
        ELSE true
    END)
)
SELECT
    line_id,
    nullif(request_id, 'null') AS request_id,
    nullif(user_id, 'null') AS user_id,
    nullif(track_id, 'null') AS track_id,
    try_cast(epoch AS BIGINT) AS request_ts_epoch,
    try_cast(replace(score, ',', '.') AS DOUBLE) AS p_skip,
    texts['user_skip_rate_7d']::FLOAT AS user_skip_rate_7d,
    texts['user_plays_7d']::BIGINT AS user_plays_7d,
    texts['user_avg_play_ms']::FLOAT AS user_avg_play_ms,
    texts['track_lifetime_plays']::BIGINT AS track_lifetime_plays,
    texts['track_lifetime_skip_rate']::FLOAT AS track_lifetime_skip_rate,
    texts['genre']::INTEGER AS genre,
    texts['tempo']::FLOAT AS tempo,
    texts['track_plays_last_1h']::BIGINT AS track_plays_last_1h,
    texts['track_skips_last_1h']::BIGINT AS track_skips_last_1h,
    texts['hour_of_day']::INTEGER AS hour_of_day,
    texts['is_weekend']::BOOLEAN AS is_weekend
FROM records JOIN features USING (line_id)
WHERE request_ts_epoch IS NOT NULL
