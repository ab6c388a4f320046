-- uses: parsed_records
SELECT * FROM parsed_records
WHERE event_type < 17 AND (run_id IS NOT NULL OR dest_sign_route_text IS NOT NULL)
