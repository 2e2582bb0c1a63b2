-- Every pushed window once, from its latest push, and which one is its track's newest.
SELECT track_id, event_timestamp, track_plays_last_1h, track_skips_last_1h, batch_id, pushed_at,
       event_timestamp = max(event_timestamp) OVER (PARTITION BY track_id) AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY track_id, event_timestamp ORDER BY pushed_at DESC, batch_id DESC) AS rn
      FROM track_pushes)
WHERE rn = 1
