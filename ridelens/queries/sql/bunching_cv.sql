-- uses: hub_headways
SELECT route, period, coalesce(h.hour, -1) AS hour, count(*) AS headways, avg(gap / 60) AS mean_min,
       var_samp(gap / 60) AS var_min, stddev_samp(gap / 60) AS std_min, std_min / mean_min AS cv
FROM hub_headways h
GROUP BY route, period, ROLLUP (h.hour)
