-- uses: labelled_visits
SELECT leg, route, bus_id, event_date, visit_seq, run_id, period, stop_id, hour,
       arrival - lag(departure) OVER w AS run_sec
FROM (
    SELECT 'outbound' AS leg, * FROM labelled_visits WHERE stop_role IN ('hub_b', 'terminal')
    UNION ALL
    SELECT 'inbound', * FROM labelled_visits WHERE stop_role IN ('terminal', 'hub_a')
)
WHERE period IS NOT NULL
WINDOW w AS (PARTITION BY leg, route, run_id, event_date ORDER BY arrival, bus_id, visit_seq)
QUALIFY lag(bus_id) OVER w = bus_id AND if(
    leg = 'outbound',
    stop_role = 'terminal' AND lag(stop_role) OVER w = 'hub_b' AND run_sec BETWEEN 180 AND 1200,
    lag(stop_role) OVER w = 'terminal' AND run_sec BETWEEN 180 AND 1800)
