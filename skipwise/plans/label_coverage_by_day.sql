-- Per label date and stored view: labels, labels with a view row within the TTL, and the share.
WITH {feature_views},
m AS (
    SELECT CAST(l.ts AS DATE) AS label_date,
           coalesce(us.s >= l.ts - INTERVAL 2 DAY, false) AS u_hit,
           coalesce(ts_.s >= l.ts - INTERVAL 2 DAY, false) AS t_hit,
           coalesce(rt.s >= l.ts - INTERVAL 2 HOUR, false) AS r_hit
    FROM labels l
    ASOF LEFT JOIN user_stats us ON us.user_id = l.user_id AND us.s <= l.ts
    ASOF LEFT JOIN track_stats ts_ ON ts_.track_id = l.track_id AND ts_.s <= l.ts
    ASOF LEFT JOIN track_realtime rt ON rt.track_id = l.track_id AND rt.s <= l.ts
)
SELECT label_date, 'user_stats' AS view_name, count(*) AS labels, count_if(u_hit) AS matched,
       count_if(u_hit) / count(*) AS match_rate FROM m GROUP BY label_date
UNION ALL
SELECT label_date, 'track_stats', count(*), count_if(t_hit), count_if(t_hit) / count(*) FROM m GROUP BY label_date
UNION ALL
SELECT label_date, 'track_realtime', count(*), count_if(r_hit), count_if(r_hit) / count(*) FROM m GROUP BY label_date
