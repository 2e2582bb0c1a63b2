-- Per label date: clock-hour plays (newest track_realtime row within 2 hours, missing as 0)
-- against the exact count of the track's used plays in [t - 1 hour, t).
WITH {feature_views},
exact AS (
    SELECT l.event_id, count(e.event_id) AS n
    FROM labels l
    LEFT JOIN t_used e ON e.track_id = l.track_id AND e.ts >= l.ts - INTERVAL 1 HOUR AND e.ts < l.ts
    GROUP BY l.event_id
),
clock AS (
    SELECT l.event_id, CAST(l.ts AS DATE) AS label_date,
           CASE WHEN rt.s >= l.ts - INTERVAL 2 HOUR THEN rt.track_plays_last_1h END AS n
    FROM labels l
    ASOF LEFT JOIN track_realtime rt ON rt.track_id = l.track_id AND rt.s <= l.ts
),
gaps AS (
    SELECT c.label_date, abs(coalesce(c.n, 0) - x.n) AS gap FROM clock c JOIN exact x USING (event_id)
)
SELECT label_date, count(*) AS labels, count_if(gap > 0) AS differing,
       avg(gap) AS mean_abs_gap, max(gap) AS max_abs_gap
FROM gaps GROUP BY label_date
