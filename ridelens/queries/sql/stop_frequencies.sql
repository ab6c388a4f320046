-- uses: stop_visits
SELECT route, stop_id, stop_name, count(*) AS visits
FROM stop_visits LEFT JOIN stop_inventory USING (stop_id)
GROUP BY ALL
