-- The figures of every month's report, one per row.
-- uses: headway_report, capacity_report, travel_time_report, total_boardings
SELECT route, year_month, 'headway' AS section, band,
       unnest(['met', 'p50', 'p75', 'p90']) AS metric, unnest([met, p50, p75, p90]) AS value
FROM headway_report
UNION ALL
SELECT route, year_month, 'capacity', band,
       unnest(['loops', 'p0_30', 'p31_50', 'p51_65', 'p66_plus']), unnest([loops, p0_30, p31_50, p51_65, p66_plus])
FROM capacity_report
UNION ALL
SELECT route, year_month, 'travel_time', band,
       unnest(['loops', 'inbound_min', 'outbound_min']), unnest([loops, inbound_min, outbound_min])
FROM travel_time_report
UNION ALL
SELECT route, year_month, 'total', 'all', 'boardings', boardings FROM total_boardings
