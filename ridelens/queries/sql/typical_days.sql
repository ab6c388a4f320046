-- Percentiles, over the dates, of each direction's half-hour totals.
-- uses: labelled_visits
SELECT route, direction, bucket, count(*) AS days,
       quantile_cont(ons, 0.5) AS med_boardings, quantile_cont(ons, 0.9) AS p90_boardings,
       quantile_cont(offs, 0.5) AS med_alightings, quantile_cont(offs, 0.9) AS p90_alightings
FROM (
    SELECT route, direction, bucket, event_date,
           coalesce(sum(boardings), 0)::BIGINT AS ons, coalesce(sum(alightings), 0)::BIGINT AS offs
    FROM labelled_visits
    WHERE direction IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
