-- Each request with the newest row of each view within its TTL before the request time.
WITH {feature_views},
requests AS (
    SELECT request_id, user_id, track_id, request_ts_epoch,
           to_timestamp(request_ts_epoch) AT TIME ZONE 'UTC' AS ts
    FROM predict_requests
)
SELECT r.request_id, r.user_id, r.track_id, r.request_ts_epoch,
       CASE WHEN us.s >= r.ts - INTERVAL 2 DAY THEN us.user_skip_rate_7d END AS user_skip_rate_7d,
       CASE WHEN us.s >= r.ts - INTERVAL 2 DAY THEN us.user_plays_7d END AS user_plays_7d,
       CASE WHEN us.s >= r.ts - INTERVAL 2 DAY THEN us.user_avg_play_ms END AS user_avg_play_ms,
       CASE WHEN ts_.s >= r.ts - INTERVAL 2 DAY THEN ts_.track_lifetime_plays END AS track_lifetime_plays,
       CASE WHEN ts_.s >= r.ts - INTERVAL 2 DAY THEN ts_.track_lifetime_skip_rate END AS track_lifetime_skip_rate,
       CASE WHEN ts_.s >= r.ts - INTERVAL 2 DAY THEN ts_.genre END AS genre,
       CASE WHEN ts_.s >= r.ts - INTERVAL 2 DAY THEN ts_.tempo END AS tempo,
       CASE WHEN rt.s >= r.ts - INTERVAL 2 HOUR THEN rt.track_plays_last_1h END AS track_plays_last_1h,
       CASE WHEN rt.s >= r.ts - INTERVAL 2 HOUR THEN rt.track_skips_last_1h END AS track_skips_last_1h,
       CAST(hour(r.ts) AS INTEGER) AS hour_of_day,
       isodow(r.ts) >= 6 AS is_weekend
FROM requests r
ASOF LEFT JOIN user_stats us ON us.user_id = r.user_id AND us.s <= r.ts
ASOF LEFT JOIN track_stats ts_ ON ts_.track_id = r.track_id AND ts_.s <= r.ts
ASOF LEFT JOIN track_realtime rt ON rt.track_id = r.track_id AND rt.s <= r.ts
