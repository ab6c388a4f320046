-- uses: stop_visits
SELECT route, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM (
    SELECT route, unnest(['boardings', 'alightings', 'max_load', 'dwell_sec']) AS measure,
           unnest([boardings, alightings, max_load, dwell_sec]) AS value
    FROM stop_visits
)
GROUP BY ALL
