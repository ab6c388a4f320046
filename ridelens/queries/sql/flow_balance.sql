-- uses: labelled_visits
SELECT *, boardings - alightings AS difference, 100 * difference / nullif(boardings, 0) AS difference_pct
FROM (
    SELECT route, year_month, coalesce(sum(boardings), 0)::BIGINT AS boardings,
           coalesce(sum(alightings), 0)::BIGINT AS alightings
    FROM labelled_visits
    GROUP BY ALL
)
