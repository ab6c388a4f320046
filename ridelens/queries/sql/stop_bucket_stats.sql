-- uses: labelled_visits
SELECT route, stop_id, bucket, measure, count(value) AS n, avg(value) AS mean,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.95) AS p95
FROM (
    SELECT *, unnest(['boardings', 'alightings', 'max_load', 'net']) AS measure,
           unnest([boardings, alightings, max_load, boardings - alightings]) AS value
    FROM labelled_visits
)
GROUP BY ALL
