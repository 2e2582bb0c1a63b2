-- Capped training set: the training rows of the 10,000 labels with the smallest event_id.
WITH {feature_views},
capped AS (SELECT * FROM labels ORDER BY event_id LIMIT 10000)
SELECT l.event_id, l.user_id, l.track_id, l.ts AT TIME ZONE 'UTC' AS event_timestamp, l.label,
       CAST(floor(epoch_us(l.ts) / 1000000) AS BIGINT) AS request_ts_epoch,
       CASE WHEN us.s >= l.ts - INTERVAL 2 DAY THEN us.user_skip_rate_7d END AS user_skip_rate_7d,
       CASE WHEN us.s >= l.ts - INTERVAL 2 DAY THEN us.user_plays_7d END AS user_plays_7d,
       CASE WHEN us.s >= l.ts - INTERVAL 2 DAY THEN us.user_avg_play_ms END AS user_avg_play_ms,
       CASE WHEN ts_.s >= l.ts - INTERVAL 2 DAY THEN ts_.track_lifetime_plays END AS track_lifetime_plays,
       CASE WHEN ts_.s >= l.ts - INTERVAL 2 DAY THEN ts_.track_lifetime_skip_rate END AS track_lifetime_skip_rate,
       CASE WHEN ts_.s >= l.ts - INTERVAL 2 DAY THEN ts_.genre END AS genre,
       CASE WHEN ts_.s >= l.ts - INTERVAL 2 DAY THEN ts_.tempo END AS tempo,
       CASE WHEN rt.s >= l.ts - INTERVAL 2 HOUR THEN rt.track_plays_last_1h END AS track_plays_last_1h,
       CASE WHEN rt.s >= l.ts - INTERVAL 2 HOUR THEN rt.track_skips_last_1h END AS track_skips_last_1h,
       CAST(hour(l.ts) AS INTEGER) AS hour_of_day,
       isodow(l.ts) >= 6 AS is_weekend
FROM capped l
ASOF LEFT JOIN user_stats us ON us.user_id = l.user_id AND us.s <= l.ts
ASOF LEFT JOIN track_stats ts_ ON ts_.track_id = l.track_id AND ts_.s <= l.ts
ASOF LEFT JOIN track_realtime rt ON rt.track_id = l.track_id AND rt.s <= l.ts
