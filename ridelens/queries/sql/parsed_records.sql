-- Every raw record with the types of a ping.
WITH typed AS (
    SELECT source_file, source_row,
           nullif(COLUMNS('^(dest_sign_route_text|block_id|trip_id|route_id|operator_id|timepoint_id)$'), ''),
           try_strptime('20' || regexp_extract(COLUMNS('_time$'), '^[0-9]{10}[0-5][0-9]$'), '%Y%m%d%H%M%S'),
           try_cast(regexp_extract(
               COLUMNS('_door_|^(event_type|bus_id|run_id|passenger_load|stop_sequence)$'),
               '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT),
           try_cast(regexp_extract(
               COLUMNS(['latitude', 'longitude', 'heading', 'odometer_distance']),
               '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
    FROM raw_pings
), clocked AS (
    SELECT COLUMNS(lambda name: name NOT LIKE '%time'), typed.event_time::DATE AS event_date,
           (epoch(COLUMNS('_time$'))::BIGINT % 86400)::INTEGER
    FROM typed
)
SELECT source_file, source_row, event_date, bus_id, run_id, dest_sign_route_text, block_id, trip_id, route_id,
       stop_sequence, latitude, longitude, heading, operator_id, odometer_distance, timepoint_id, event_type,
       event_time,
       try(stop_front_door_entry + stop_back_door_entry) AS boardings,
       try(stop_front_door_exit + stop_back_door_exit) AS alightings,
       passenger_load, trip_start_time, departure_time, enter_stop_window_time, exit_stop_window_time
FROM clocked
