-- uses: labelled_visits
SELECT route, bus_id, event_date, visit_seq, run_id, stop_role, arrival, boardings, q1, q3, fence, is_outlier,
       coalesce(stop_role = 'hub_b' AND lag(is_outlier AND stop_role = 'hub_a') OVER w, false) AS follows_outlier
FROM (
    SELECT *, quantile_cont(boardings, 0.25) OVER baseline AS q1, quantile_cont(boardings, 0.75) OVER baseline AS q3,
           q3 + 1.5 * (q3 - q1) AS fence, coalesce(in_window AND boardings > fence, false) AS is_outlier
    FROM (
        SELECT *, direction = 'Outbound' AND arrival BETWEEN 14 * 3600 AND 16 * 3600 AS in_window
        FROM labelled_visits
    )
    WINDOW baseline AS (PARTITION BY route, stop_id, in_window)
)
WINDOW w AS (PARTITION BY route, bus_id, event_date ORDER BY visit_seq, run_id)
QUALIFY in_window AND (is_outlier OR follows_outlier)
