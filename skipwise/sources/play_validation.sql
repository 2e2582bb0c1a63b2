-- Play table validation: one row per event_id with its copy count and first failing check.
SELECT event_id,
       any_value(user_id) AS user_id, any_value(track_id) AS track_id, any_value(genre) AS genre,
       any_value(event_timestamp) AS event_timestamp, any_value(played_ms) AS played_ms,
       any_value(track_len_ms) AS track_len_ms, any_value(skipped) AS skipped,
       any_value(device) AS device,
       count(*) AS copies,
       CASE
         WHEN any_value(user_id) IS NULL OR any_value(track_id) IS NULL OR any_value(genre) IS NULL
           OR any_value(event_timestamp) IS NULL OR any_value(played_ms) IS NULL
           OR any_value(track_len_ms) IS NULL OR any_value(skipped) IS NULL OR any_value(device) IS NULL
           THEN 'missing'
         WHEN any_value(genre) NOT IN ('synthwave', 'jazz', 'techno', 'ambient', 'pop')
           OR any_value(device) NOT IN ('android', 'ios')
           OR any_value(played_ms) < 0 OR any_value(played_ms) > any_value(track_len_ms)
           THEN 'bad_value'
         WHEN any_value(event_timestamp) < TIMESTAMPTZ '2026-03-02 00:00:00+00'
           OR any_value(event_timestamp) >= TIMESTAMPTZ '2026-05-01 00:00:00+00'
           THEN 'out_of_range'
       END AS reason
FROM plays
GROUP BY event_id
