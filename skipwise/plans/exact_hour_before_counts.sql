-- Each label with its track's used events in exactly [t - 1 hour, t), by a range join.
WITH {feature_views}
SELECT l.event_id, l.track_id, l.ts AT TIME ZONE 'UTC' AS event_timestamp,
       count(e.event_id) AS track_plays_last_1h,
       count_if(coalesce(e.skipped, false)) AS track_skips_last_1h
FROM labels l
LEFT JOIN t_used e ON e.track_id = l.track_id AND e.ts >= l.ts - INTERVAL 1 HOUR AND e.ts < l.ts
GROUP BY l.event_id, l.track_id, l.ts
