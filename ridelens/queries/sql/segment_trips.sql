-- Walks through each run's day one visit at a time, remembering the stops of the current trip.
-- uses: weekday_visits
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY route, event_date, run_id, direction) AS series,
           row_number() OVER (
               PARTITION BY route, event_date, run_id, direction ORDER BY arrival, stop_id, bus_id, visit_seq
           ) AS place
    FROM weekday_visits
    WHERE direction IS NOT NULL
), walk AS (
    SELECT series, place, 0::BIGINT AS trip_no, [stop_id] AS served FROM placed WHERE place = 1
    UNION ALL
    SELECT p.series, p.place, trip_no + list_contains(served, p.stop_id)::INTEGER,
           if(list_contains(served, p.stop_id), [p.stop_id], list_append(served, p.stop_id))
    FROM walk JOIN placed p ON p.series = walk.series AND p.place = walk.place + 1
)
SELECT route, bus_id, event_date, visit_seq, run_id, direction, trip_no, stop_id, arrival, boardings, alightings
FROM placed JOIN walk USING (series, place)
