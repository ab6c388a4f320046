-- uses: visit_excess
SELECT route, rank, bus_id, event_date, visit_seq, run_id, stop_id, excess, event_time, boardings, alightings
FROM sessionize_pings
JOIN (
    SELECT *, extra_ons + extra_offs AS excess,
           row_number() OVER (
               PARTITION BY route ORDER BY extra_ons + extra_offs DESC, bus_id, event_date, visit_seq, run_id
           )::INTEGER AS rank
    FROM visit_excess
    WHERE records > 1
    QUALIFY rank <= 3
) USING (route, bus_id, event_date, visit_seq, run_id)
