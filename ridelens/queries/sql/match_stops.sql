-- uses: matched_pings
SELECT route, source_file, source_row, bus_id, run_id, event_date, event_time, stop_id, is_dummy
FROM matched_pings
