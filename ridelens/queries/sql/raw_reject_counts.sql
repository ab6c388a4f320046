-- uses: parsed_records
SELECT source_file, count(*) AS records,
       count(*) FILTER (verdict = 1) AS no_type,
       count(*) FILTER (verdict = 2) AS diagnostic,
       count(*) FILTER (verdict = 3) AS unassigned,
       count(*) FILTER (verdict = 4) AS no_date,
       count(*) FILTER (verdict = 5) AS other_year,
       count(*) FILTER (verdict = 6) AS storable,
       count(*) FILTER (verdict = 6 AND (boardings IS NULL OR alightings IS NULL)) AS null_counts
FROM (
    SELECT *, CASE WHEN event_type IS NULL THEN 1
                   WHEN event_type >= 17 THEN 2
                   WHEN run_id IS NULL AND dest_sign_route_text IS NULL THEN 3
                   WHEN event_date IS NULL THEN 4
                   WHEN year(event_date) <> 2026 THEN 5
                   ELSE 6 END AS verdict
    FROM parsed_records
)
GROUP BY source_file
