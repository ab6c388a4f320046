-- uses: trip_summary
SELECT route, direction, hour, count(*) AS trips, avg(boardings) AS avg_boardings,
       avg(boardings) / 50 * 100 AS pct_of_comfort, quantile_cont(boardings, 0.5) AS median_boardings,
       quantile_cont(boardings, 0.75) AS p75_boardings, quantile_cont(boardings, 0.9) AS p90_boardings
FROM trip_summary
WHERE is_complete
GROUP BY ALL
