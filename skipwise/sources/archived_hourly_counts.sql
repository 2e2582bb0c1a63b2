-- Hourly per-track counts from the archived topic: accepted messages, each event_id once
-- (first by broker_ts, topic_partition, msg_offset), keyed by the payload track_id.
WITH decoded AS (
{include:play_message_decode}
),
accepted AS (
    SELECT d.*, m.broker_ts
    FROM decoded d JOIN play_messages m USING (topic_partition, msg_offset)
    WHERE d.reason IS NULL
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, topic_partition, msg_offset) AS rn
        FROM accepted
    ) WHERE rn = 1
)
SELECT track_id,
       (date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS event_timestamp,
       count(*) AS track_plays_last_1h,
       count_if(coalesce(skipped, false)) AS track_skips_last_1h
FROM firsts
WHERE track_id IS NOT NULL
GROUP BY track_id, date_trunc('hour', event_timestamp AT TIME ZONE 'UTC')
