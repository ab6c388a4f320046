-- uses: weekday_visits
SELECT route, stop_id, hour, direction, count(*) AS observations, avg(riders) AS avg_boardings
FROM (
    SELECT route, stop_id, hour, direction, event_date, run_id, coalesce(sum(boardings), 0) AS riders
    FROM weekday_visits
    WHERE direction IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
