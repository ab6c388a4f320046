-- uses: trip_pair_loads
WITH days AS (
    SELECT route, year_month, count(DISTINCT event_date) AS days FROM weekday_visits GROUP BY ALL
), riders AS (
    SELECT route, year_month, hour, coalesce(sum(boardings), 0) AS boardings, coalesce(sum(alightings), 0) AS alightings
    FROM weekday_visits
    GROUP BY ALL
), waits AS (
    SELECT route, year_month, hour, quantile_cont(gap, 0.5) / 60 AS median_headway,
           quantile_cont(gap, 0.75) / 60 AS p75_headway, quantile_cont(gap, 0.9) / 60 AS p90_headway
    FROM (
        SELECT *, arrival - lag(arrival) OVER (
            PARTITION BY route, year_month, stop_id ORDER BY event_date, arrival, bus_id, visit_seq, run_id) AS gap
        FROM weekday_visits
        WHERE stop_role IS NOT NULL
    )
    WHERE gap BETWEEN 0 AND 25 * 60
    GROUP BY ALL
), loads AS (
    SELECT route, strftime(event_date, '%Y-%m') AS year_month, hour, count(*) AS pairs, avg(pair_load) AS avg_pair_load,
           100 * count(*) FILTER (pair_load >= 50) / count(*) AS pct_comfort_plus,
           100 * count(*) FILTER (pair_load >= 65) / count(*) AS pct_crush
    FROM trip_pair_loads
    GROUP BY ALL
)
SELECT route, year_month, hour, boardings / days AS avg_boardings, alightings / days AS avg_alightings,
       median_headway, p75_headway, p90_headway, pairs, avg_pair_load, pct_comfort_plus, pct_crush
FROM riders
JOIN days USING (route, year_month)
JOIN waits USING (route, year_month, hour)
LEFT JOIN loads USING (route, year_month, hour)
