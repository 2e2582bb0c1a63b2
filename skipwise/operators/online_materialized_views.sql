-- Online tables: per stored view and key, the newest row with start <= s <= end (nulls kept).
WITH {feature_views},
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC) AS rn FROM user_stats
                     WHERE s BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-05-01 00:00:00') WHERE rn = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY s DESC) AS rn FROM track_stats
                     WHERE s BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-05-01 00:00:00') WHERE rn = 1),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY s DESC) AS rn FROM track_realtime
                     WHERE s BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-05-01 00:00:00') WHERE rn = 1)
SELECT 'user_stats' AS view_name, user_id AS entity_id, s AT TIME ZONE 'UTC' AS event_timestamp,
       user_skip_rate_7d, user_plays_7d, user_avg_play_ms,
       NULL::BIGINT AS track_lifetime_plays, NULL::FLOAT AS track_lifetime_skip_rate, NULL::INTEGER AS genre,
       NULL::FLOAT AS tempo, NULL::BIGINT AS track_plays_last_1h, NULL::BIGINT AS track_skips_last_1h
FROM u
UNION ALL
SELECT 'track_stats', track_id, s AT TIME ZONE 'UTC', NULL, NULL, NULL,
       track_lifetime_plays, track_lifetime_skip_rate, genre, tempo, NULL, NULL
FROM t
UNION ALL
SELECT 'track_realtime', track_id, s AT TIME ZONE 'UTC', NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       track_plays_last_1h, track_skips_last_1h
FROM r
