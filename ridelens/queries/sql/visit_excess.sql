-- Per visit, the sum of its pings' counts less their maximum.
-- uses: sessionize_pings
SELECT route, bus_id, event_date, visit_seq, run_id, count(*) AS records,
       coalesce(sum(boardings) - max(boardings), 0)::BIGINT AS extra_ons,
       coalesce(sum(alightings) - max(alightings), 0)::BIGINT AS extra_offs
FROM sessionize_pings
GROUP BY ALL
