-- Online track_realtime after all pushes: per track the push with the greatest
-- (event_timestamp, pushed_at, batch_id).
SELECT track_id, event_timestamp, track_plays_last_1h, track_skips_last_1h FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id
                                 ORDER BY event_timestamp DESC, pushed_at DESC, batch_id DESC) AS rn
    FROM track_pushes WHERE track_id IS NOT NULL
) WHERE rn = 1
