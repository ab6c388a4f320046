-- uses: labelled_visits
SELECT route, bus_id, event_date, visit_seq, run_id, stop_role, arrival, boardings, alightings, is_outlier,
       coalesce(stop_role = 'hub_b' AND lag(is_outlier AND stop_role = 'hub_a') OVER w, false) AS follows_outlier
FROM (
    SELECT *, direction = 'Outbound' AND arrival BETWEEN 14 * 3600 AND 16 * 3600 AS in_window,
           coalesce(in_window AND boardings > if(stop_role = 'hub_a', 38, 32), false) AS is_outlier
    FROM labelled_visits
)
WINDOW w AS (PARTITION BY route, bus_id, event_date ORDER BY visit_seq, run_id)
QUALIFY in_window AND (is_outlier OR follows_outlier)
