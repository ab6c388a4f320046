-- uses: numbered_pings
SELECT route, bus_id, event_date, visit_seq, run_id, stop_id, event_time, source_file, source_row,
       boardings, alightings
FROM numbered_pings
