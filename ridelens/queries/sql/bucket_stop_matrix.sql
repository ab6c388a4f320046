-- uses: labelled_visits
SELECT route, bucket,
       coalesce(sum(boardings) FILTER (stop_role = 'terminal'), 0)::BIGINT AS terminal,
       coalesce(sum(boardings) FILTER (stop_role = 'lot'), 0)::BIGINT AS lot,
       coalesce(sum(boardings) FILTER (stop_role = 'annex_a'), 0)::BIGINT AS annex_a,
       coalesce(sum(boardings) FILTER (stop_role = 'annex_b'), 0)::BIGINT AS annex_b,
       coalesce(sum(boardings) FILTER (stop_role = 'hub_a'), 0)::BIGINT AS hub_a,
       coalesce(sum(boardings) FILTER (stop_role = 'hub_b'), 0)::BIGINT AS hub_b,
       coalesce(sum(boardings) FILTER (stop_role IS NULL), 0)::BIGINT AS other_stops
FROM labelled_visits
GROUP BY ALL
