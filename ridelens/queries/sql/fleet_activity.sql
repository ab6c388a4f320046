-- uses: route_pings
SELECT route, event_date + to_seconds(event_time // 1800 * 1800) AS window_start,
       count(DISTINCT (source_file, source_row)) AS pings, count(DISTINCT bus_id) AS buses,
       count(DISTINCT run_id) AS runs, max(passenger_load) AS max_load
FROM route_pings
GROUP BY ALL
