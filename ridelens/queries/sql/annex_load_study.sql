-- uses: active_buses_by_bucket
WITH loads AS (
    SELECT route, bucket, avg(max_load) AS mean_load, quantile_cont(max_load, 0.5) AS median_load,
           quantile_cont(max_load, 0.95) AS p95_load
    FROM labelled_visits
    WHERE stop_role = 'annex_b'
    GROUP BY ALL
), riders AS (
    SELECT route, bucket, quantile_cont(boardings, 0.5) AS median_boardings,
           quantile_cont(boardings, 0.95) AS p95_boardings
    FROM labelled_visits
    WHERE stop_role IN ('annex_a', 'annex_b')
    GROUP BY ALL
)
SELECT * EXCLUDE (days)
FROM loads JOIN active_buses_by_bucket USING (route, bucket) JOIN riders USING (route, bucket)
WHERE bucket >= '07:00' AND bucket < '12:30'
