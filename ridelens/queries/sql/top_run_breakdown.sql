-- uses: top_runs
SELECT route, stop_id, event_date, bus_id, run_id, coalesce(sum(v.boardings), 0)::BIGINT AS boardings,
       top_runs.boardings AS run_boardings
FROM morning_lot_visits v JOIN top_runs USING (route, event_date, bus_id, run_id)
WHERE rank = 1
GROUP BY ALL
