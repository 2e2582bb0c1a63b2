-- Generic events mapped to plays: k from props, v = round(value * 1000), h = first 8 hex digits of md5.
WITH e AS (
    SELECT event_id, ts, user_id,
           CAST(json_extract(props, '$.k') AS BIGINT) AS k,
           CAST(round(value * 1000) AS BIGINT) AS v
    FROM events
),
d AS (
    SELECT *,
           CAST(120000 + 1800 * k AS INTEGER) AS track_len_ms,
           CAST('0x' || substr(md5(CAST(event_id AS VARCHAR)), 1, 8) AS BIGINT) % 1000 < 200 + 6 * k AS skipped
    FROM e
)
SELECT CAST(event_id AS VARCHAR) AS event_id,
       'u_' || CASE WHEN user_id >= 0 THEN lpad(CAST(user_id AS VARCHAR), CAST(greatest(4, length(CAST(user_id AS VARCHAR))) AS INTEGER), '0')
                    ELSE '-' || lpad(CAST(-user_id AS VARCHAR), 3, '0') END AS user_id,
       't_' || CASE WHEN k >= 0 THEN lpad(CAST(k AS VARCHAR), CAST(greatest(4, length(CAST(k AS VARCHAR))) AS INTEGER), '0')
                    ELSE '-' || lpad(CAST(-k AS VARCHAR), 3, '0') END AS track_id,
       CASE WHEN k % 5 >= 0 THEN ['synthwave', 'jazz', 'techno', 'ambient', 'pop'][k % 5 + 1] END AS genre,
       ts AT TIME ZONE 'UTC' AS event_timestamp,
       CAST(CASE WHEN skipped THEN v % 30000 ELSE 30000 + v % (track_len_ms - 30000) END AS INTEGER) AS played_ms,
       track_len_ms,
       skipped,
       CASE WHEN event_id % 2 = 0 THEN 'android' ELSE 'ios' END AS device
FROM d
