-- uses: weekday_visits
SELECT route, hour, ons / days AS avg_boardings_per_day, offs AS total_alightings, avg_dwell_sec,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos, ons - offs AS net_flow,
       ons / nullif(offs + 1, 0) AS flow_ratio, ln(1 + avg_dwell_sec) AS dwell_log, active_runs
FROM (
    SELECT route, hour, coalesce(sum(boardings), 0)::BIGINT AS ons, coalesce(sum(alightings), 0)::BIGINT AS offs,
           avg(dwell_sec) AS avg_dwell_sec, count(DISTINCT run_id) AS active_runs
    FROM weekday_visits
    GROUP BY ALL
)
JOIN (SELECT route, count(DISTINCT event_date) AS days FROM weekday_visits GROUP BY ALL) USING (route)
