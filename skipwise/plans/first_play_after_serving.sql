-- Each served score with the first play of the same user and track within the next 24 hours.
WITH {feature_views},
lines AS (SELECT DISTINCT request_id, user_id, track_id, request_ts_epoch, p_skip,
                 to_timestamp(request_ts_epoch) AT TIME ZONE 'UTC' AS t FROM served_features)
SELECT request_id, request_ts_epoch, p_skip, event_id, ts AT TIME ZONE 'UTC' AS event_timestamp, label
FROM (SELECT s.*, l.event_id, l.ts, l.label,
             row_number() OVER (PARTITION BY s.request_id ORDER BY l.ts, l.event_id) AS rn
      FROM lines s LEFT JOIN labels l ON l.user_id = s.user_id AND l.track_id = s.track_id
                                     AND l.ts >= s.t AND l.ts < s.t + INTERVAL 24 HOUR)
WHERE rn = 1
