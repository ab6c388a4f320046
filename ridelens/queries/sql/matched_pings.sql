-- Whole pings with their route and stop.
-- uses: route_pings, route_stops
WITH stop_at AS (
    SELECT p.route, p.latitude, p.longitude, arg_min(s.stop_id, s.priority) AS stop_id
    FROM (SELECT DISTINCT route, latitude, longitude FROM route_pings) p JOIN route_stops s USING (route)
    WHERE sqrt(pow(p.latitude - s.latitude, 2) + pow(p.longitude - s.longitude, 2)) < 0.0005
    GROUP BY ALL
)
SELECT route_pings.*, stop_id, coalesce(stop_id IN (dummy_in, dummy_out), false) AS is_dummy
FROM route_pings LEFT JOIN stop_at USING (route, latitude, longitude)
