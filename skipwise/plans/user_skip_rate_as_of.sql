-- Each label with the newest user_stats row of its user stamped within [t - 2 days, t].
WITH {feature_views}
SELECT l.event_id, l.user_id, l.ts AT TIME ZONE 'UTC' AS event_timestamp,
       CASE WHEN us.s >= l.ts - INTERVAL 2 DAY THEN us.s AT TIME ZONE 'UTC' END AS feature_ts,
       CASE WHEN us.s >= l.ts - INTERVAL 2 DAY THEN us.user_skip_rate_7d END AS user_skip_rate_7d,
       CASE WHEN us.s >= l.ts - INTERVAL 2 DAY THEN us.user_plays_7d END AS user_plays_7d,
       CASE WHEN us.s >= l.ts - INTERVAL 2 DAY THEN us.user_avg_play_ms END AS user_avg_play_ms
FROM labels l
ASOF LEFT JOIN user_stats us ON us.user_id = l.user_id AND us.s <= l.ts
