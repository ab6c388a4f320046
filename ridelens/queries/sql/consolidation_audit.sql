-- uses: visit_excess
SELECT route, count(*) AS visits, count(*) FILTER (records > 1) AS multi_ping_visits,
       count(*) FILTER (extra_ons <> 0) AS boardings_differ, count(*) FILTER (extra_offs <> 0) AS alightings_differ,
       quantile_cont(extra_ons, 0.5) FILTER (extra_ons <> 0) AS median_extra_boardings,
       quantile_cont(extra_offs, 0.5) FILTER (extra_offs <> 0) AS median_extra_alightings
FROM visit_excess
GROUP BY ALL
