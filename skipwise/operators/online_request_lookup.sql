-- Requests joined to online rows by key, each used only within its TTL of the request time.
WITH {feature_views},
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC) AS rn FROM user_stats
                     WHERE s BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-05-01 00:00:00') WHERE rn = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY s DESC) AS rn FROM track_stats
                     WHERE s BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-05-01 00:00:00') WHERE rn = 1),
r AS (SELECT track_id, track_plays_last_1h, track_skips_last_1h, event_timestamp AT TIME ZONE 'UTC' AS s FROM (
          SELECT *, row_number() OVER (PARTITION BY track_id
                                       ORDER BY event_timestamp DESC, pushed_at DESC, batch_id DESC) AS rn
          FROM track_pushes WHERE track_id IS NOT NULL) WHERE rn = 1),
q AS (SELECT request_id, user_id, track_id, request_ts_epoch,
             to_timestamp(request_ts_epoch) AT TIME ZONE 'UTC' AS ts FROM predict_requests)
SELECT q.request_id, q.user_id, q.track_id, q.request_ts_epoch,
       CASE WHEN u.s BETWEEN q.ts - INTERVAL 2 DAY AND q.ts THEN u.user_skip_rate_7d END AS user_skip_rate_7d,
       CASE WHEN u.s BETWEEN q.ts - INTERVAL 2 DAY AND q.ts THEN u.user_plays_7d END AS user_plays_7d,
       CASE WHEN u.s BETWEEN q.ts - INTERVAL 2 DAY AND q.ts THEN u.user_avg_play_ms END AS user_avg_play_ms,
       CASE WHEN t.s BETWEEN q.ts - INTERVAL 2 DAY AND q.ts THEN t.track_lifetime_plays END AS track_lifetime_plays,
       CASE WHEN t.s BETWEEN q.ts - INTERVAL 2 DAY AND q.ts THEN t.track_lifetime_skip_rate END AS track_lifetime_skip_rate,
       CASE WHEN t.s BETWEEN q.ts - INTERVAL 2 DAY AND q.ts THEN t.genre END AS genre,
       CASE WHEN t.s BETWEEN q.ts - INTERVAL 2 DAY AND q.ts THEN t.tempo END AS tempo,
       CASE WHEN r.s BETWEEN q.ts - INTERVAL 2 HOUR AND q.ts THEN r.track_plays_last_1h END AS track_plays_last_1h,
       CASE WHEN r.s BETWEEN q.ts - INTERVAL 2 HOUR AND q.ts THEN r.track_skips_last_1h END AS track_skips_last_1h,
       CAST(hour(q.ts) AS INTEGER) AS hour_of_day,
       isodow(q.ts) >= 6 AS is_weekend
FROM q
LEFT JOIN u ON u.user_id = q.user_id
LEFT JOIN t ON t.track_id = q.track_id
LEFT JOIN r ON r.track_id = q.track_id
