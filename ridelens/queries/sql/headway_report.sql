-- uses: headways, headway_bands
SELECT m.route, m.year_month, band, band_order, count(headway_min) AS headways,
       avg((headway_min <= target)::INTEGER) AS met, quantile_cont(headway_min, 0.5) AS p50,
       quantile_cont(headway_min, 0.75) AS p75, quantile_cont(headway_min, 0.9) AS p90
FROM (SELECT DISTINCT route, year_month, unnest([1, 2, 3, 4, 5, 6, 7]) AS band_order FROM labelled_visits) m
JOIN headway_bands USING (band_order)
LEFT JOIN headways h ON h.route = m.route AND strftime(h.event_date, '%Y-%m') = m.year_month
                    AND h.arrival // 60 BETWEEN first_minute AND last_minute
GROUP BY ALL
