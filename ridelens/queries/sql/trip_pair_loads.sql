-- uses: segment_trips
SELECT route, event_date, run_id, direction, trip_no, a.arrival // 3600 AS hour,
       printf('%02d:%02d', a.arrival // 3600, a.arrival % 3600 // 1800 * 30) AS bucket,
       a.boardings + b.boardings AS pair_boardings, a.alightings + b.alightings AS pair_alightings,
       greatest(pair_boardings, pair_alightings) AS pair_load
FROM segment_trips a
JOIN segment_trips b USING (route, event_date, run_id, direction, trip_no)
JOIN route_profiles USING (route)
WHERE a.stop_id = hub_a AND b.stop_id = hub_b
  AND (a.arrival, a.stop_id) < (b.arrival, b.stop_id) AND b.arrival - a.arrival <= 600
