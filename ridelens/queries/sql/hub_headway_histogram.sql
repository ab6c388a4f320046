-- uses: hub_headways
WITH bins AS (
    SELECT *, unnest(range(30))::INTEGER AS bin
    FROM (
        SELECT route, period, if(min(gap) = max(gap), 30, 0) AS pad, min(gap) - pad AS lo, max(gap) + pad AS hi
        FROM hub_headways
        GROUP BY route, period
    )
)
SELECT route, period, bin, (lo + (hi - lo) * bin / 30) / 60 AS from_min,
       (lo + (hi - lo) * (bin + 1) / 30) / 60 AS to_min,
       count(*) FILTER (least(30 * (gap - lo) // (hi - lo), 29) = bin) AS headways
FROM bins JOIN hub_headways USING (route, period)
GROUP BY ALL
