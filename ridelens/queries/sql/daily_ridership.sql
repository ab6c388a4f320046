-- uses: stop_visits
SELECT route, event_date, coalesce(sum(boardings), 0)::BIGINT AS boardings FROM stop_visits GROUP BY ALL
