-- uses: merge_stop_pairs
SELECT route, bus_id, event_date, visit_seq, run_id, stop_id, arrival, boardings, alightings
FROM merge_stop_pairs JOIN route_profiles USING (route)
WHERE bus_id = suspect_bus AND (boardings > 60 OR alightings > 60)
