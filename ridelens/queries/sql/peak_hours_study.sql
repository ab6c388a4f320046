-- uses: weekday_visits
SELECT *, quantile_cont(boardings, 0.25) OVER w AS q1, quantile_cont(boardings, 0.75) OVER w AS q3,
       CASE WHEN row_number() OVER (w ORDER BY boardings DESC, hour) = 1 THEN 'peak'
            WHEN boardings >= q3 THEN 'high' WHEN boardings <= q1 THEN 'off_peak' ELSE 'normal' END AS tier
FROM (
    SELECT route, hour, coalesce(sum(boardings), 0)::BIGINT AS boardings,
           coalesce(sum(alightings), 0)::BIGINT AS alightings, avg(dwell_sec) AS avg_dwell_sec
    FROM weekday_visits
    WHERE event_date BETWEEN DATE '2026-03-02' AND DATE '2026-04-17'
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY route)
