-- Shared definitions: used events, the three stored views (s = row time) and labels.
used AS (
    SELECT event_id,
           any_value(user_id) AS user_id, any_value(track_id) AS track_id,
           any_value(event_timestamp AT TIME ZONE 'UTC') AS ts,
           any_value(skipped) AS skipped, any_value(played_ms) AS played_ms, any_value(genre) AS genre
    FROM plays
    WHERE event_timestamp >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
      AND event_timestamp < TIMESTAMPTZ '2026-05-01 00:00:00+00'
    GROUP BY event_id
),
u_used AS (SELECT * FROM used WHERE user_id IS NOT NULL),
t_used AS (SELECT * FROM used WHERE track_id IS NOT NULL),
u_spine AS (
    SELECT unnest(generate_series(CAST(CAST(min(ts) AS DATE) + 7 AS TIMESTAMP),
                                  CAST(CAST(max(ts) AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS t
    FROM u_used
),
user_stats AS (
    SELECT u.user_id, s.t AS s,
           CAST(count_if(coalesce(u.skipped, false)) / count(*) AS FLOAT) AS user_skip_rate_7d,
           count(*) AS user_plays_7d,
           CAST(avg(u.played_ms) AS FLOAT) AS user_avg_play_ms
    FROM u_spine s JOIN u_used u ON u.ts >= s.t - INTERVAL 7 DAY AND u.ts < s.t
    GROUP BY u.user_id, s.t
),
t_spine AS (
    SELECT unnest(generate_series(CAST(CAST(min(ts) AS DATE) + 1 AS TIMESTAMP),
                                  CAST(CAST(max(ts) AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS t
    FROM t_used
),
t_joined AS (SELECT s.t, u.track_id, u.skipped, u.genre FROM t_spine s JOIN t_used u ON u.ts < s.t),
t_totals AS (
    SELECT track_id, t, count(*) AS plays, count_if(coalesce(skipped, false)) AS skips
    FROM t_joined GROUP BY track_id, t
),
t_modes AS (
    SELECT track_id, t, genre FROM (
        SELECT track_id, t, genre,
               row_number() OVER (PARTITION BY track_id, t ORDER BY count(*) DESC, genre ASC) AS rn
        FROM t_joined WHERE genre IS NOT NULL GROUP BY track_id, t, genre
    ) WHERE rn = 1
),
track_stats AS (
    SELECT tt.track_id, tt.t AS s, tt.plays AS track_lifetime_plays,
           CAST(tt.skips / tt.plays AS FLOAT) AS track_lifetime_skip_rate,
           CAST(coalesce(gc.code, -1) AS INTEGER) AS genre,
           CAST(60 + (CAST('0x' || substr(md5(tt.track_id), 1, 8) AS BIGINT) % 120) AS FLOAT) AS tempo
    FROM t_totals tt
    LEFT JOIN t_modes m ON m.track_id = tt.track_id AND m.t = tt.t
    LEFT JOIN genre_codes gc ON gc.genre = m.genre
),
track_realtime AS (
    SELECT track_id, date_trunc('hour', ts) + INTERVAL 1 HOUR AS s,
           count(*) AS track_plays_last_1h, count_if(coalesce(skipped, false)) AS track_skips_last_1h
    FROM t_used GROUP BY track_id, date_trunc('hour', ts)
),
labels AS (
    SELECT event_id, user_id, track_id, ts, skipped AS label
    FROM used WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND skipped IS NOT NULL
)
