-- Fused hub visits without the faulty counter's wild ones, each with its load.
-- uses: suspect_counts
SELECT route, bus_id, event_date, visit_seq, run_id, arrival, fused, greatest(boardings, alightings) AS hub_load
FROM merge_stop_pairs ANTI JOIN suspect_counts USING (route, bus_id, event_date, visit_seq, run_id)
WHERE is_hub
