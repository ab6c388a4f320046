-- The seconds between arrivals at the first hub stop, within each period.
-- uses: labelled_visits
SELECT route, period, hour,
       arrival - lag(arrival) OVER (
           PARTITION BY route, period ORDER BY event_date, arrival, bus_id, visit_seq, run_id) AS gap
FROM labelled_visits
WHERE stop_role = 'hub_a' AND period IS NOT NULL
QUALIFY gap > 0 AND gap <= 3600
