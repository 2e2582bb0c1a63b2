-- Feature rows with events that arrived over 30 seconds after the row's time, rebuilt from all events.
WITH decoded AS (
{include:play_message_decode}
),
topic AS (
    SELECT d.* EXCLUDE (topic_partition, msg_offset, reason), m.broker_ts AT TIME ZONE 'UTC' AS arrived
    FROM decoded d JOIN main.play_messages m USING (topic_partition, msg_offset)
    WHERE d.reason IS NULL AND d.event_id NOT IN (SELECT event_id FROM main.plays)
    QUALIFY row_number() OVER (PARTITION BY d.event_id ORDER BY m.broker_ts, topic_partition, msg_offset) = 1
),
plays AS (SELECT * FROM main.plays UNION ALL BY NAME SELECT * EXCLUDE (arrived) FROM topic),
{feature_views},
late AS (SELECT u.*, t.arrived FROM used u JOIN topic t USING (event_id))
SELECT 'user_stats' AS view_name, f.user_id AS entity_id, f.s AT TIME ZONE 'UTC' AS event_timestamp,
       count(*) AS late_plays,
       any_value(user_skip_rate_7d) AS user_skip_rate_7d, any_value(user_plays_7d) AS user_plays_7d,
       any_value(user_avg_play_ms) AS user_avg_play_ms,
       NULL::BIGINT AS track_lifetime_plays, NULL::FLOAT AS track_lifetime_skip_rate, NULL::INTEGER AS genre,
       NULL::FLOAT AS tempo, NULL::BIGINT AS track_plays_last_1h, NULL::BIGINT AS track_skips_last_1h
FROM user_stats f JOIN late l
  ON l.user_id = f.user_id AND l.ts >= f.s - INTERVAL 7 DAY AND l.ts < f.s AND l.arrived > f.s + INTERVAL 30 SECOND
GROUP BY f.user_id, f.s
UNION ALL
SELECT 'track_stats', f.track_id, f.s AT TIME ZONE 'UTC', count(*), NULL, NULL, NULL,
       any_value(track_lifetime_plays), any_value(track_lifetime_skip_rate), any_value(f.genre), any_value(tempo),
       NULL, NULL
FROM track_stats f JOIN late l ON l.track_id = f.track_id AND l.ts < f.s AND l.arrived > f.s + INTERVAL 30 SECOND
GROUP BY f.track_id, f.s
UNION ALL
SELECT 'track_realtime', f.track_id, f.s AT TIME ZONE 'UTC', count(*), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       any_value(track_plays_last_1h), any_value(track_skips_last_1h)
FROM track_realtime f JOIN late l
  ON l.track_id = f.track_id AND l.ts >= f.s - INTERVAL 1 HOUR AND l.ts < f.s AND l.arrived > f.s + INTERVAL 30 SECOND
GROUP BY f.track_id, f.s
