-- uses: labelled_visits
SELECT route, bus_id, event_date, visit_seq, run_id, stop_id, arrival,
       arrival - lag(arrival) OVER (
           PARTITION BY route, stop_id, year_month ORDER BY event_date, arrival, bus_id, visit_seq, run_id
       ) AS headway_sec,
       headway_sec / 60 AS headway_min,
       if(hour = 0, event_date - 1, event_date) AS service_date, if(hour = 0, 24, hour) AS service_hour
FROM labelled_visits
WHERE stop_role IN ('terminal', 'lot', 'hub_a', 'hub_b')
QUALIFY headway_sec >= 0 AND headway_sec < 1320
