-- uses: trip_pair_loads
SELECT route, hour, count(*) AS pairs, avg(pair_load) AS avg_pair_load,
       100 * count(*) FILTER (pair_load >= 50) / count(*) AS pct_comfort_plus,
       100 * count(*) FILTER (pair_load >= 65) / count(*) AS pct_crush
FROM trip_pair_loads
GROUP BY ALL
