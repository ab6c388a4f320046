-- uses: segment_run_times
WITH bins AS (
    SELECT *, unnest(range(30))::INTEGER AS bin
    FROM (
        SELECT route, leg, period, if(min(run_sec) = max(run_sec), 30, 0) AS pad,
               min(run_sec) - pad AS lo, max(run_sec) + pad AS hi
        FROM segment_run_times
        GROUP BY route, leg, period
    )
)
SELECT route, leg, period, bin, (lo + (hi - lo) * bin / 30) / 60 AS from_min,
       (lo + (hi - lo) * (bin + 1) / 30) / 60 AS to_min,
       count(*) FILTER (least(30 * (run_sec - lo) // (hi - lo), 29) = bin) AS runs
FROM bins JOIN segment_run_times USING (route, leg, period)
GROUP BY ALL
