-- uses: merge_stop_pairs
SELECT route, rows_before, count(*) FILTER (m.fused) AS fused, count(*) AS rows_after,
       count(*) FILTER (NOT m.fused) AS leftovers
FROM merge_stop_pairs m
JOIN (SELECT route, count(*) AS rows_before FROM labelled_visits WHERE direction = 'Outbound' GROUP BY ALL)
     USING (route)
WHERE is_hub
GROUP BY ALL
