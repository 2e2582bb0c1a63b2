-- Play message decoding with JSON type checks: malformed, missing, bad_value, or accepted.
WITH m AS (
    SELECT topic_partition, msg_offset, msg_value AS j,
           coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false) AS is_obj
    FROM play_messages
),
f AS (
    SELECT topic_partition, msg_offset, is_obj,
           CASE WHEN is_obj THEN json_type(j, '$.event_id') END AS t_event_id,
           CASE WHEN is_obj THEN json_type(j, '$.user_id') END AS t_user_id,
           CASE WHEN is_obj THEN json_type(j, '$.track_id') END AS t_track_id,
           CASE WHEN is_obj THEN json_type(j, '$.genre') END AS t_genre,
           CASE WHEN is_obj THEN json_type(j, '$.event_timestamp') END AS t_ts,
           CASE WHEN is_obj THEN json_type(j, '$.played_ms') END AS t_played,
           CASE WHEN is_obj THEN json_type(j, '$.track_len_ms') END AS t_len,
           CASE WHEN is_obj THEN json_type(j, '$.skipped') END AS t_skipped,
           CASE WHEN is_obj THEN json_type(j, '$.device') END AS t_device,
           CASE WHEN is_obj THEN j ->> '$.event_id' END AS event_id,
           CASE WHEN is_obj THEN j ->> '$.user_id' END AS user_id,
           CASE WHEN is_obj THEN j ->> '$.track_id' END AS track_id,
           CASE WHEN is_obj THEN j ->> '$.genre' END AS genre,
           CASE WHEN is_obj THEN j ->> '$.event_timestamp' END AS ts_text,
           CASE WHEN is_obj THEN TRY_CAST(j ->> '$.played_ms' AS HUGEINT) END AS played_ms,
           CASE WHEN is_obj THEN TRY_CAST(j ->> '$.track_len_ms' AS HUGEINT) END AS track_len_ms,
           CASE WHEN is_obj THEN j ->> '$.skipped' END AS skipped_text,
           CASE WHEN is_obj THEN j ->> '$.device' END AS device
    FROM m
),
c AS (
    SELECT *,
           CASE WHEN t_ts = 'VARCHAR'
                 AND regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                 AND (NOT regexp_matches(ts_text, '[+-]\d{2}:\d{2}$')
                      OR CAST(substr(ts_text, length(ts_text) - 4, 2) AS INTEGER) <= 18)
                THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS ts,
           CASE
             WHEN NOT is_obj THEN 'malformed'
             WHEN t_event_id IS NULL OR t_event_id = 'NULL' OR t_user_id IS NULL OR t_user_id = 'NULL'
               OR t_track_id IS NULL OR t_track_id = 'NULL' OR t_genre IS NULL OR t_genre = 'NULL'
               OR t_ts IS NULL OR t_ts = 'NULL' OR t_played IS NULL OR t_played = 'NULL'
               OR t_len IS NULL OR t_len = 'NULL' OR t_skipped IS NULL OR t_skipped = 'NULL'
               OR t_device IS NULL OR t_device = 'NULL' THEN 'missing'
           END AS early
    FROM f
),
r AS (
    SELECT *,
           coalesce(early, CASE
             WHEN t_event_id <> 'VARCHAR' OR t_user_id <> 'VARCHAR' OR t_track_id <> 'VARCHAR'
               OR t_genre <> 'VARCHAR' OR t_device <> 'VARCHAR'
               OR t_played NOT IN ('BIGINT', 'UBIGINT') OR t_len NOT IN ('BIGINT', 'UBIGINT')
               OR played_ms NOT BETWEEN -2147483648 AND 2147483647
               OR track_len_ms NOT BETWEEN -2147483648 AND 2147483647
               OR t_skipped <> 'BOOLEAN' OR ts IS NULL
               OR genre NOT IN ('synthwave', 'jazz', 'techno', 'ambient', 'pop')
               OR device NOT IN ('android', 'ios') THEN 'bad_value' END) AS reason
    FROM c
)
SELECT topic_partition, msg_offset,
       CASE WHEN reason IS NULL THEN event_id END AS event_id,
       CASE WHEN reason IS NULL THEN user_id END AS user_id,
       CASE WHEN reason IS NULL THEN track_id END AS track_id,
       CASE WHEN reason IS NULL THEN genre END AS genre,
       CASE WHEN reason IS NULL THEN ts END AS event_timestamp,
       CASE WHEN reason IS NULL THEN CAST(played_ms AS INTEGER) END AS played_ms,
       CASE WHEN reason IS NULL THEN CAST(track_len_ms AS INTEGER) END AS track_len_ms,
       CASE WHEN reason IS NULL THEN skipped_text = 'true' END AS skipped,
       CASE WHEN reason IS NULL THEN device END AS device,
       reason
FROM r
