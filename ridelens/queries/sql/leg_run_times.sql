-- uses: merge_stop_pairs
SELECT route, bus_id, event_date, visit_seq, run_id, if(is_hub, 'inbound', 'outbound') AS leg, arrival,
       arrival - lag(departure) OVER w AS run_sec,
       CASE WHEN arrival < 5 * 3600 THEN '12-5a' WHEN arrival < 5.5 * 3600 THEN NULL
            WHEN arrival < 7 * 3600 THEN '5:30-7a' WHEN arrival < 10 * 3600 THEN '7-10a'
            WHEN arrival < 16 * 3600 THEN '10a-4p' WHEN arrival < 19 * 3600 THEN '4-7p' ELSE '7p-12a' END AS band
FROM merge_stop_pairs JOIN route_profiles USING (route)
WHERE is_hub OR stop_id = terminal
WINDOW w AS (PARTITION BY route, bus_id, event_date ORDER BY run_id, arrival, visit_seq)
QUALIFY is_hub <> lag(is_hub) OVER w AND run_sec >= 0 AND run_sec < 1200
