-- uses: labelled_visits
SELECT route, direction, bucket, count(*) AS n, q1, median, q3, min(boardings) FILTER (inside) AS whisker_low,
       max(boardings) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, quantile_cont(boardings, 0.25) OVER w AS q1, quantile_cont(boardings, 0.5) OVER w AS median,
           quantile_cont(boardings, 0.75) OVER w AS q3,
           boardings BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM labelled_visits
    WHERE direction IS NOT NULL AND boardings IS NOT NULL
    WINDOW w AS (PARTITION BY route, direction, bucket)
)
GROUP BY ALL
