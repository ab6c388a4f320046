-- uses: labelled_visits
SELECT route, bus_id, event_date, visit_seq, run_id, stop_id, arrival,
       CASE WHEN stop_role = 'hub_a' AND lead(stop_role) OVER w IS DISTINCT FROM 'hub_b' THEN 'a_without_b'
            WHEN stop_role = 'hub_b' AND lag(stop_role) OVER w IS DISTINCT FROM 'hub_a' THEN 'b_without_a'
       END AS problem
FROM labelled_visits
WHERE direction = 'Outbound'
WINDOW w AS (PARTITION BY route, run_id, event_date ORDER BY arrival, bus_id, visit_seq)
QUALIFY problem IS NOT NULL
