-- uses: parse_export_clocks
SELECT route, count(*) AS rows_before, count(*) FILTER (opens_pair) AS fused, rows_before - fused AS rows_after,
       rows_before - 2 * fused AS leftovers,
       count(*) FILTER (stop_id = hub_a AND next_stop IS DISTINCT FROM hub_b) AS a_without_b,
       count(*) FILTER (stop_id = hub_b AND last_stop IS DISTINCT FROM hub_a) AS b_without_a
FROM (
    SELECT *, lag(stop_id) OVER w AS last_stop, lead(stop_id) OVER w AS next_stop,
           stop_id = hub_a AND next_stop = hub_b AND lead(bus_id) OVER w = bus_id
               AND lead(arrival_ts) OVER w <= arrival_ts + INTERVAL 300 SECOND AS opens_pair
    FROM visit_exports JOIN parse_export_clocks USING (row_id) JOIN route_profiles USING (route)
    WHERE stop_id IN (hub_a, hub_b) AND run_id IS NOT NULL AND arrival_ts IS NOT NULL
    WINDOW w AS (PARTITION BY route, run_id, event_date ORDER BY arrival_ts, row_id)
)
GROUP BY route
