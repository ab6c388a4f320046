-- uses: monthly_service_review
SELECT route, year_month, count(*) AS hours,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS pearson_r,
       first(hour ORDER BY x DESC, hour) AS peak_hour, first(hour ORDER BY y DESC, hour) AS worst_headway_hour
FROM (SELECT *, avg_boardings AS x, median_headway AS y FROM monthly_service_review)
GROUP BY ALL
