-- Newest daily feature row per user and track, from the plays and the first message of each event they lack.
WITH decoded AS (
{include:play_message_decode}
),
topic AS (
    SELECT d.* EXCLUDE (topic_partition, msg_offset, reason)
    FROM decoded d JOIN main.play_messages m USING (topic_partition, msg_offset)
    WHERE d.reason IS NULL AND d.event_id NOT IN (SELECT event_id FROM main.plays)
    QUALIFY row_number() OVER (PARTITION BY d.event_id ORDER BY m.broker_ts, topic_partition, msg_offset) = 1
),
plays AS (SELECT * FROM main.plays UNION ALL BY NAME SELECT * FROM topic),
{feature_views}
SELECT 'user_stats' AS view_name, user_id AS entity_id, s AT TIME ZONE 'UTC' AS event_timestamp,
       user_skip_rate_7d, user_plays_7d, user_avg_play_ms,
       NULL::BIGINT AS track_lifetime_plays, NULL::FLOAT AS track_lifetime_skip_rate, NULL::INTEGER AS genre,
       NULL::FLOAT AS tempo
FROM user_stats QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY s DESC) = 1
UNION ALL
SELECT 'track_stats', track_id, s AT TIME ZONE 'UTC', NULL, NULL, NULL,
       track_lifetime_plays, track_lifetime_skip_rate, genre, tempo
FROM track_stats QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY s DESC) = 1
