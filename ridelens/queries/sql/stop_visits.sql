-- uses: numbered_pings
SELECT *, departure - arrival AS dwell_sec, arrival // 3600 AS hour, arrival % 3600 // 60 AS minute
FROM (
    SELECT route, bus_id, event_date, visit_seq, run_id, stop_id,
           max(boardings) AS boardings, max(alightings) AS alightings, max(passenger_load) AS max_load,
           last(dest_sign_route_text ORDER BY event_time, source_file, source_row)
               FILTER (dest_sign_route_text IS NOT NULL) AS dest,
           least(min(event_time), min(enter_stop_window_time)) AS arrival,
           greatest(max(event_time), max(departure_time), max(exit_stop_window_time)) AS departure
    FROM numbered_pings
    GROUP BY ALL
)
