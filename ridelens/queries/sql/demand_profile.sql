-- uses: weekday_visits
SELECT *, CASE WHEN row_number() OVER (w ORDER BY boardings DESC, bucket) = 1 THEN 'peak'
               WHEN boardings >= quantile_cont(boardings, 0.75) OVER w THEN 'high'
               WHEN boardings <= quantile_cont(boardings, 0.25) OVER w THEN 'off_peak'
               ELSE 'normal' END AS tier
FROM (
    SELECT route, bucket, coalesce(sum(boardings), 0)::BIGINT AS boardings,
           coalesce(sum(alightings), 0)::BIGINT AS alightings, avg(dwell_sec) AS avg_dwell_sec
    FROM weekday_visits
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY route)
