-- uses: hub_loops
SELECT m.route, m.year_month, band, band_order, count(l.arrival) AS loops,
       count(*) FILTER (hub_load <= 30) AS p0_30, count(*) FILTER (hub_load BETWEEN 31 AND 50) AS p31_50,
       count(*) FILTER (hub_load BETWEEN 51 AND 65) AS p51_65, count(*) FILTER (hub_load > 65) AS p66_plus
FROM (SELECT DISTINCT route, year_month, unnest([1, 2, 3, 4, 5, 6, 7]) AS band_order FROM labelled_visits) m
JOIN (VALUES ('5-6a', 1, 5, 5), ('6-7a', 2, 6, 6), ('7-8a', 3, 7, 7), ('8a-2p', 4, 8, 13), ('2-8p', 5, 14, 19),
             ('8-10p', 6, 20, 21), ('10p-12a', 7, 22, 23)) bands(band, band_order, first_hour, last_hour)
     USING (band_order)
LEFT JOIN hub_loops l ON l.route = m.route AND strftime(l.event_date, '%Y-%m') = m.year_month
                     AND l.arrival // 3600 BETWEEN first_hour AND last_hour
GROUP BY ALL
