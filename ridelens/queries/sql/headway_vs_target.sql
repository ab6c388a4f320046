-- uses: weekday_visits
WITH gaps AS (
    SELECT route, hour, run_id,
           (arrival - lag(arrival) OVER (
               PARTITION BY route, stop_id ORDER BY event_date, arrival, bus_id, visit_seq, run_id)) / 60 AS gap,
           if(stop_role IS NOT NULL AND gap BETWEEN 0 AND 25, gap, NULL) AS headway
    FROM weekday_visits
)
SELECT route, hour, count(headway) AS headways, quantile_cont(headway, 0.5) AS median_headway,
       quantile_cont(headway, 0.75) AS p75_headway, quantile_cont(headway, 0.9) AS p90_headway,
       max(headway) AS max_headway,
       CASE WHEN hour <= 4 THEN 20 WHEN hour IN (6, 7) THEN 3
            WHEN hour BETWEEN 14 AND 19 OR hour >= 22 THEN 5 ELSE 10 END AS target_min,
       count(DISTINCT run_id) AS active_runs
FROM (SELECT route, unnest(range(24))::INTEGER AS hour FROM (SELECT DISTINCT route FROM weekday_visits))
LEFT JOIN gaps USING (route, hour)
GROUP BY route, hour
