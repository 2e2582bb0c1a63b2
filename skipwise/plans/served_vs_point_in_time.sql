-- Training/serving skew: each distinct served line against the point-in-time features at its
-- request time; per feature, lines compared, mismatches and null counts.
WITH {feature_views},
lines AS (
    SELECT request_id, any_value(user_id) AS user_id, any_value(track_id) AS track_id,
           any_value(request_ts_epoch) AS request_ts_epoch, any_value(features) AS f
    FROM served_features GROUP BY request_id
),
q AS (SELECT *, to_timestamp(request_ts_epoch) AT TIME ZONE 'UTC' AS ts FROM lines),
x AS (
    SELECT q.f,
           CASE WHEN us.s >= q.ts - INTERVAL 2 DAY THEN us.user_skip_rate_7d END AS user_skip_rate_7d,
           CASE WHEN us.s >= q.ts - INTERVAL 2 DAY THEN us.user_plays_7d END AS user_plays_7d,
           CASE WHEN us.s >= q.ts - INTERVAL 2 DAY THEN us.user_avg_play_ms END AS user_avg_play_ms,
           CASE WHEN ts_.s >= q.ts - INTERVAL 2 DAY THEN ts_.track_lifetime_plays END AS track_lifetime_plays,
           CASE WHEN ts_.s >= q.ts - INTERVAL 2 DAY THEN ts_.track_lifetime_skip_rate END AS track_lifetime_skip_rate,
           CASE WHEN ts_.s >= q.ts - INTERVAL 2 DAY THEN ts_.genre END AS genre,
           CASE WHEN ts_.s >= q.ts - INTERVAL 2 DAY THEN ts_.tempo END AS tempo,
           CASE WHEN rt.s >= q.ts - INTERVAL 2 HOUR THEN rt.track_plays_last_1h END AS track_plays_last_1h,
           CASE WHEN rt.s >= q.ts - INTERVAL 2 HOUR THEN rt.track_skips_last_1h END AS track_skips_last_1h,
           CAST(hour(q.ts) AS INTEGER) AS hour_of_day,
           isodow(q.ts) >= 6 AS is_weekend
    FROM q
    ASOF LEFT JOIN user_stats us ON us.user_id = q.user_id AND us.s <= q.ts
    ASOF LEFT JOIN track_stats ts_ ON ts_.track_id = q.track_id AND ts_.s <= q.ts
    ASOF LEFT JOIN track_realtime rt ON rt.track_id = q.track_id AND rt.s <= q.ts
),
pairs AS (
    SELECT 'user_skip_rate_7d' AS feature_name, CAST(f.user_skip_rate_7d AS DOUBLE) AS a, CAST(user_skip_rate_7d AS DOUBLE) AS b, true AS is_float FROM x
    UNION ALL SELECT 'user_plays_7d', f.user_plays_7d, user_plays_7d, false FROM x
    UNION ALL SELECT 'user_avg_play_ms', f.user_avg_play_ms, user_avg_play_ms, true FROM x
    UNION ALL SELECT 'track_lifetime_plays', f.track_lifetime_plays, track_lifetime_plays, false FROM x
    UNION ALL SELECT 'track_lifetime_skip_rate', f.track_lifetime_skip_rate, track_lifetime_skip_rate, true FROM x
    UNION ALL SELECT 'genre', f.genre, genre, false FROM x
    UNION ALL SELECT 'tempo', f.tempo, tempo, true FROM x
    UNION ALL SELECT 'track_plays_last_1h', f.track_plays_last_1h, track_plays_last_1h, false FROM x
    UNION ALL SELECT 'track_skips_last_1h', f.track_skips_last_1h, track_skips_last_1h, false FROM x
    UNION ALL SELECT 'hour_of_day', f.hour_of_day, hour_of_day, false FROM x
    UNION ALL SELECT 'is_weekend', CAST(f.is_weekend AS DOUBLE), CAST(is_weekend AS DOUBLE), false FROM x
)
SELECT feature_name,
       count(*) AS compared,
       count_if((a IS NULL) <> (b IS NULL)
                OR (a IS NOT NULL AND b IS NOT NULL AND
                    CASE WHEN is_float THEN abs(a - b) > 1e-6 * greatest(abs(a), abs(b)) ELSE a <> b END)) AS mismatches,
       count_if(a IS NULL) AS served_nulls,
       count_if(b IS NULL) AS expected_nulls,
       mismatches / compared AS mismatch_rate
FROM pairs
GROUP BY feature_name
