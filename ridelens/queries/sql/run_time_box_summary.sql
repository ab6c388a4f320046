-- uses: segment_run_times
SELECT route, leg, period, hour, count(*) AS n, q1, median, q3, min(run_sec) FILTER (inside) AS whisker_low,
       max(run_sec) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, quantile_cont(run_sec, 0.25) OVER w AS q1, quantile_cont(run_sec, 0.5) OVER w AS median,
           quantile_cont(run_sec, 0.75) OVER w AS q3,
           run_sec BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM segment_run_times
    WINDOW w AS (PARTITION BY route, leg, period, hour)
)
GROUP BY ALL
