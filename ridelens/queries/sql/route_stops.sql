SELECT route, stop_id, priority, stop_name, longitude, latitude
FROM (
    SELECT route, stop_id, min(line_no) AS priority
    FROM pattern_stops
    WHERE route IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN stop_inventory USING (stop_id)
