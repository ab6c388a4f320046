-- uses: matched_pings
WITH places AS (
    SELECT run_id, latitude, longitude, bool_and(is_dummy) AS only_dummies
    FROM matched_pings WHERE stop_id IS NOT NULL GROUP BY ALL
), fates AS (
    SELECT event_date, run_id,
           CASE WHEN run_id IS NULL THEN 'no_run'
                WHEN NOT EXISTS (FROM route_profiles WHERE run_low < run_id AND run_id < run_high) THEN 'no_route'
                WHEN bus_id IS NULL THEN 'no_bus'
                WHEN (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE THEN 'no_position'
                WHEN only_dummies IS NULL THEN 'off_stop'
                WHEN only_dummies THEN 'dummy_only' ELSE 'used' END AS fate
    FROM pings LEFT JOIN places USING (run_id, latitude, longitude)
)
SELECT event_date, count(*) AS pings,
       count(*) FILTER (fate = 'no_run') AS no_run, count(*) FILTER (fate = 'no_route') AS no_route,
       count(*) FILTER (fate = 'no_bus') AS no_bus, count(*) FILTER (fate = 'no_position') AS no_position,
       count(*) FILTER (fate = 'off_stop') AS off_stop, count(*) FILTER (fate = 'dummy_only') AS dummy_only,
       count(*) FILTER (fate = 'used') AS used, count(DISTINCT run_id) FILTER (fate = 'no_route') AS unrouted_runs
FROM fates
GROUP BY event_date
