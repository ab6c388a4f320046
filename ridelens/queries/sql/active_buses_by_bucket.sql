-- uses: labelled_visits
SELECT route, bucket, count(DISTINCT event_date) AS days,
       count(DISTINCT (event_date, bus_id)) / count(DISTINCT event_date) AS avg_buses
FROM labelled_visits
GROUP BY ALL
