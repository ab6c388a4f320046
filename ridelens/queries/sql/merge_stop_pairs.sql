-- uses: labelled_visits
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY route, run_id, event_date ORDER BY arrival, bus_id, visit_seq) AS place
    FROM labelled_visits
), second_halves AS (
    SELECT b.*
    FROM placed a JOIN placed b USING (route, run_id, event_date, bus_id)
    WHERE b.place = a.place + 1 AND a.stop_role = 'hub_a' AND b.stop_role = 'hub_b' AND b.arrival - a.arrival <= 600
)
SELECT a.route, a.bus_id, a.event_date, a.visit_seq, a.run_id,
       if(a.direction = 'Outbound', 999, a.stop_id) AS stop_id,
       coalesce(a.direction = 'Outbound', false) AS is_hub,
       b.place IS NOT NULL AS fused,
       if(fused, a.boardings + b.boardings, a.boardings) AS boardings,
       if(fused, a.alightings + b.alightings, a.alightings) AS alightings,
       greatest(a.max_load, b.max_load) AS max_load,
       a.arrival, coalesce(b.departure, a.departure) AS departure,
       coalesce(b.departure, a.departure) - a.arrival AS dwell_sec
FROM (FROM placed ANTI JOIN second_halves USING (route, run_id, event_date, place)) a
LEFT JOIN second_halves b
       ON b.route = a.route AND b.run_id = a.run_id AND b.event_date = a.event_date AND b.place = a.place + 1
