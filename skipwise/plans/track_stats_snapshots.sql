-- track_stats: per track and midnight T after its first used event, lifetime totals before T,
-- the code of the most frequent genre before T (ties to the smallest string) and the tempo bucket.
WITH used AS (
    SELECT event_id,
           any_value(track_id) AS track_id,
           any_value(event_timestamp AT TIME ZONE 'UTC') AS ts,
           any_value(skipped) AS skipped,
           any_value(genre) AS genre
    FROM plays
    WHERE track_id IS NOT NULL
      AND event_timestamp >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
      AND event_timestamp < TIMESTAMPTZ '2026-05-01 00:00:00+00'
    GROUP BY event_id
),
spine AS (
    SELECT unnest(generate_series(CAST(CAST(min(ts) AS DATE) + 1 AS TIMESTAMP),
                                  CAST(CAST(max(ts) AS DATE) AS TIMESTAMP),
                                  INTERVAL 1 DAY)) AS t
    FROM used
),
joined AS (
    SELECT s.t, u.track_id, u.skipped, u.genre FROM spine s JOIN used u ON u.ts < s.t
),
totals AS (
    SELECT track_id, t, count(*) AS plays, count_if(coalesce(skipped, false)) AS skips FROM joined GROUP BY track_id, t
),
genre_counts AS (
    SELECT track_id, t, genre, count(*) AS n FROM joined WHERE genre IS NOT NULL GROUP BY track_id, t, genre
),
modes AS (
    SELECT track_id, t, genre FROM (
        SELECT *, row_number() OVER (PARTITION BY track_id, t ORDER BY n DESC, genre ASC) AS rn
        FROM genre_counts
    ) WHERE rn = 1
)
SELECT tt.track_id,
       tt.t AT TIME ZONE 'UTC' AS event_timestamp,
       tt.plays AS track_lifetime_plays,
       CAST(tt.skips / tt.plays AS FLOAT) AS track_lifetime_skip_rate,
       CAST(coalesce(gc.code, -1) AS INTEGER) AS genre,
       CAST(60 + (CAST('0x' || substr(md5(tt.track_id), 1, 8) AS BIGINT) % 120) AS FLOAT) AS tempo
FROM totals tt
LEFT JOIN modes m ON m.track_id = tt.track_id AND m.t = tt.t
LEFT JOIN genre_codes gc ON gc.genre = m.genre
