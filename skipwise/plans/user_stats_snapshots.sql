-- user_stats: per user and midnight T, measures over the used events in [T - 7 days, T).
WITH used AS (
    SELECT event_id,
           any_value(user_id) AS user_id,
           any_value(event_timestamp AT TIME ZONE 'UTC') AS ts,
           any_value(skipped) AS skipped,
           any_value(played_ms) AS played_ms
    FROM plays
    WHERE user_id IS NOT NULL
      AND event_timestamp >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
      AND event_timestamp < TIMESTAMPTZ '2026-05-01 00:00:00+00'
    GROUP BY event_id
),
spine AS (
    SELECT unnest(generate_series(CAST(CAST(min(ts) AS DATE) + 7 AS TIMESTAMP),
                                  CAST(CAST(max(ts) AS DATE) AS TIMESTAMP),
                                  INTERVAL 1 DAY)) AS t
    FROM used
)
SELECT u.user_id,
       s.t AT TIME ZONE 'UTC' AS event_timestamp,
       CAST(count_if(coalesce(u.skipped, false)) / count(*) AS FLOAT) AS user_skip_rate_7d,
       count(*) AS user_plays_7d,
       CAST(avg(u.played_ms) AS FLOAT) AS user_avg_play_ms
FROM spine s
JOIN used u ON u.ts >= s.t - INTERVAL 7 DAY AND u.ts < s.t
GROUP BY u.user_id, s.t
