-- uses: leg_run_times
SELECT route, strftime(event_date, '%Y-%m') AS year_month, band,
       list_position(['5:30-7a', '7-10a', '10a-4p', '4-7p', '7p-12a', '12-5a'], band) AS band_order,
       count(*) FILTER (leg = 'outbound') AS loops,
       round_even(avg(run_sec) FILTER (leg = 'inbound') / 6, 0) / 10 AS inbound_min,
       round_even(avg(run_sec) FILTER (leg = 'outbound') / 6, 0) / 10 AS outbound_min
FROM leg_run_times
WHERE band IS NOT NULL
GROUP BY ALL
HAVING loops > 0
