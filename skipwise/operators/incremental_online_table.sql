-- Online track_realtime after hourly runs E from 2026-04-28 01:00 to 2026-05-01 01:00: a push is
-- seen by the run covering its event_timestamp (the first run for older windows) if it arrived by then.
WITH p AS (
    SELECT *,
           greatest(TIMESTAMPTZ '2026-04-28 01:00:00+00',
                    CASE WHEN date_trunc('hour', event_timestamp) = event_timestamp THEN event_timestamp
                         ELSE date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR END) AS covering_run
    FROM track_pushes
    WHERE track_id IS NOT NULL
),
seen AS (
    SELECT * FROM p
    WHERE covering_run <= TIMESTAMPTZ '2026-05-01 01:00:00+00' AND pushed_at <= covering_run
)
SELECT track_id, event_timestamp, track_plays_last_1h, track_skips_last_1h FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id
                                 ORDER BY event_timestamp DESC, pushed_at DESC, batch_id DESC) AS rn
    FROM seen
) WHERE rn = 1
