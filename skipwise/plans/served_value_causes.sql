-- Each served line and view: whether its values are those expected at request time, all null,
-- those of the newest equal row at or before that time, or none of these.
WITH {feature_views},
q AS (
    SELECT request_id, any_value(user_id) AS user_id, any_value(track_id) AS track_id,
           to_timestamp(any_value(request_ts_epoch)) AT TIME ZONE 'UTC' AS ts, any_value(features) AS f
    FROM served_features GROUP BY request_id
),
-- Values of every view as a list of doubles; genre, counts and flags are equal only when exactly so.
stored AS (
    SELECT 'user_stats' AS view_name, user_id AS k, s, INTERVAL 2 DAY AS ttl,
           [user_skip_rate_7d::DOUBLE, user_plays_7d, user_avg_play_ms] AS v FROM user_stats
    UNION ALL SELECT 'track_stats', track_id, s, INTERVAL 2 DAY,
           [track_lifetime_plays::DOUBLE, track_lifetime_skip_rate, genre, tempo] FROM track_stats
    UNION ALL SELECT 'track_realtime', track_id, s, INTERVAL 2 HOUR,
           [track_plays_last_1h::DOUBLE, track_skips_last_1h] FROM track_realtime
),
asked AS (
    SELECT request_id, 'user_stats' AS view_name, user_id AS k, ts, [1e-6, 0, 1e-6] AS tol,
           [f.user_skip_rate_7d::DOUBLE, f.user_plays_7d, f.user_avg_play_ms] AS a FROM q
    UNION ALL SELECT request_id, 'track_stats', track_id, ts, [0, 1e-6, 0, 1e-6],
           [f.track_lifetime_plays::DOUBLE, f.track_lifetime_skip_rate, f.genre, f.tempo] FROM q
    UNION ALL SELECT request_id, 'track_realtime', track_id, ts, [0, 0],
           [f.track_plays_last_1h::DOUBLE, f.track_skips_last_1h] FROM q
),
candidates AS (
    SELECT a.request_id, a.view_name, r.s, r.s >= a.ts - r.ttl AS fresh,
           len(list_filter(list_zip(a.a, r.v, a.tol), lambda x: NOT coalesce(
               abs(x[1] - x[2]) <= x[3] * greatest(abs(x[1]), abs(x[2])), x[1] IS NULL AND x[2] IS NULL))) = 0 AS same
    FROM asked a JOIN stored r ON r.view_name = a.view_name AND r.k = a.k AND r.s <= a.ts
),
best AS (
    SELECT request_id, view_name, max(s) FILTER (fresh) AS expected, max(s) FILTER (same) AS equal_row
    FROM candidates GROUP BY request_id, view_name
),
judged AS (
    SELECT a.request_id, a.view_name, b.expected, b.equal_row, len(list_filter(a.a, lambda x: x IS NOT NULL)) = 0 AS empty
    FROM asked a LEFT JOIN best b USING (request_id, view_name)
)
SELECT request_id, view_name,
       CASE WHEN expected = equal_row OR (expected IS NULL AND empty) THEN 'none'
            WHEN empty THEN 'missing' WHEN equal_row IS NOT NULL THEN 'stale' ELSE 'other' END AS cause,
       CASE WHEN NOT empty OR expected = equal_row THEN equal_row END AT TIME ZONE 'UTC' AS served_ts,
       expected AT TIME ZONE 'UTC' AS expected_ts
FROM judged
UNION ALL
SELECT request_id, 'request_features',
       CASE WHEN f.hour_of_day IS NOT DISTINCT FROM hour(ts) AND f.is_weekend IS NOT DISTINCT FROM (isodow(ts) >= 6) THEN 'none'
            WHEN f.hour_of_day IS NULL AND f.is_weekend IS NULL THEN 'missing' ELSE 'other' END, NULL, NULL
FROM q
