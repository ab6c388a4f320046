-- Visits with the labels that the other definitions group and filter by.
-- uses: stop_visits
SELECT stop_visits.*, suspect_bus,
       CASE stop_id WHEN terminal THEN 'terminal' WHEN lot THEN 'lot' WHEN annex_a THEN 'annex_a'
                    WHEN annex_b THEN 'annex_b' WHEN hub_a THEN 'hub_a' WHEN hub_b THEN 'hub_b' END AS stop_role,
       CASE WHEN stop_id IN (terminal, lot, annex_a, annex_b) THEN 'Inbound'
            WHEN stop_id IN (hub_a, hub_b) THEN 'Outbound' END AS direction,
       printf('%02d:%02d', hour, minute // 30 * 30) AS bucket,
       strftime(event_date, '%Y-%m') AS year_month,
       CASE WHEN event_date BETWEEN DATE '2026-02-25' AND DATE '2026-03-25' THEN 'before'
            WHEN event_date BETWEEN DATE '2026-03-27' AND DATE '2026-04-24' THEN 'after' END AS period
FROM stop_visits JOIN route_profiles USING (route)
