-- uses: stop_visits
SELECT route, list_name,
       row_number() OVER (
           PARTITION BY route, list_name ORDER BY max_load DESC, event_date DESC, bus_id, visit_seq, run_id
       )::INTEGER AS rank,
       event_date, bus_id, visit_seq, run_id, stop_id, arrival, max_load
FROM (
    SELECT 'all' AS list_name, * FROM stop_visits WHERE max_load IS NOT NULL
    UNION ALL
    SELECT 'morning', * FROM stop_visits WHERE max_load BETWEEN 51 AND 75 AND hour BETWEEN 8 AND 10
)
QUALIFY rank <= 25
