-- uses: segment_trips
SELECT route, event_date, run_id, direction, trip_no,
       event_date + to_seconds(min(arrival)) AS trip_start, event_date + to_seconds(max(arrival)) AS trip_end,
       coalesce(sum(boardings), 0)::BIGINT AS boardings, count(*) AS stops,
       count(*) = if(direction = 'Inbound', 4, 2) AS is_complete, max(arrival) // 3600 AS hour
FROM segment_trips
GROUP BY route, event_date, run_id, direction, trip_no
