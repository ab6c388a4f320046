-- Whole pings at real stops, with the number of their stay. The range frame gives repeats one number.
-- uses: matched_pings
SELECT *, sum(opens) OVER (
           PARTITION BY route, bus_id, event_date ORDER BY event_time, source_file, source_row
           RANGE UNBOUNDED PRECEDING)::BIGINT AS visit_seq
FROM (
    SELECT *, if(stop_id = lag(stop_id) OVER w AND event_time - lag(event_time) OVER w < 3600, 0, 1) AS opens
    FROM matched_pings
    WHERE bus_id IS NOT NULL AND stop_id IS NOT NULL AND NOT is_dummy
    WINDOW w AS (PARTITION BY route, bus_id, event_date ORDER BY event_time, source_file, source_row)
)
