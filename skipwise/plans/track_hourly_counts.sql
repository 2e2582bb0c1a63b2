-- track_realtime history: plays and skips per track and UTC clock hour, stamped with the hour's end.
WITH used AS (
    SELECT event_id,
           any_value(track_id) AS track_id,
           any_value(event_timestamp AT TIME ZONE 'UTC') AS ts,
           any_value(skipped) AS skipped
    FROM plays
    WHERE track_id IS NOT NULL
      AND event_timestamp >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
      AND event_timestamp < TIMESTAMPTZ '2026-05-01 00:00:00+00'
    GROUP BY event_id
)
SELECT track_id,
       (date_trunc('hour', ts) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS event_timestamp,
       count(*) AS track_plays_last_1h,
       count_if(coalesce(skipped, false)) AS track_skips_last_1h
FROM used
GROUP BY track_id, date_trunc('hour', ts)
