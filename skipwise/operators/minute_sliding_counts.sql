-- Sliding one-hour counts per track at every whole minute E, over used events in [E - 1 hour, E).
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
),
ends AS (
    SELECT track_id, skipped, date_trunc('minute', ts) + to_minutes(CAST(k AS BIGINT)) AS e
    FROM used, range(1, 61) AS r(k)
)
SELECT track_id, e AT TIME ZONE 'UTC' AS event_timestamp,
       count(*) AS track_plays_last_1h, count_if(coalesce(skipped, false)) AS track_skips_last_1h
FROM ends
GROUP BY track_id, e
