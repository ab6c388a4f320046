-- uses: headways
SELECT route, coalesce(stop_role, 'all') AS stop_role, service_hour, count(*) AS headways,
       avg(headway_min) AS mean_min, min(headway_min) AS min_min, max(headway_min) AS max_min,
       quantile_cont(headway_min, 0.5) AS p50, quantile_cont(headway_min, 0.75) AS p75,
       quantile_cont(headway_min, 0.9) AS p90
FROM headways JOIN labelled_visits v USING (route, bus_id, event_date, visit_seq, run_id)
GROUP BY route, service_hour, ROLLUP (v.stop_role)
