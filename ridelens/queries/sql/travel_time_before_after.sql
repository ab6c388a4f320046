-- uses: leg_run_times
SELECT route, period, band,
       list_position(['5:30-7a', '7-10a', '10a-4p', '4-7p', '7p-12a', '12-5a'], band) AS band_order,
       count(*) FILTER (leg = 'outbound') AS loops,
       round_even(avg(run_sec) FILTER (leg = 'inbound') / 6, 0) / 10 AS inbound_min,
       round_even(avg(run_sec) FILTER (leg = 'outbound') / 6, 0) / 10 AS outbound_min, period_visits
FROM leg_run_times
JOIN (SELECT *, count(*) OVER (PARTITION BY route, period) AS period_visits FROM labelled_visits)
     USING (route, bus_id, event_date, visit_seq, run_id)
WHERE band IS NOT NULL AND period IS NOT NULL
GROUP BY ALL
HAVING loops > 0
