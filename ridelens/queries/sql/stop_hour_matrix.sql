-- uses: weekday_visits
WITH loop_stops AS (
    SELECT route, unnest(['terminal', 'lot', 'annex_a', 'annex_b', 'hub_a', 'hub_b']) AS stop_role,
           unnest([1, 2, 3, 4, 5, 6]) AS stop_order, unnest([terminal, lot, annex_a, annex_b, hub_a, hub_b]) AS stop_id
    FROM route_profiles SEMI JOIN weekday_visits USING (route)
), cells AS (
    SELECT route, stop_id, printf('h%02d', hour) AS heading, coalesce(sum(boardings), 0)::BIGINT AS riders
    FROM weekday_visits
    WHERE NOT (stop_role IN ('annex_a', 'annex_b') AND hour < 6)
    GROUP BY ALL
)
FROM (FROM loop_stops LEFT JOIN cells USING (route, stop_id))
PIVOT (max(riders) FOR heading IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'))
