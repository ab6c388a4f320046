-- uses: labelled_visits
SELECT route, year_month, coalesce(sum(boardings), 0)::BIGINT AS boardings FROM labelled_visits GROUP BY ALL
