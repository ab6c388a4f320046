-- uses: weekday_visits
SELECT route, hour, count(*) AS visits, quantile_cont(dwell_sec, 0.5) AS median_dwell_sec
FROM weekday_visits
WHERE direction = 'Inbound'
GROUP BY ALL
