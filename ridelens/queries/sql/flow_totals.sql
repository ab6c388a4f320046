-- uses: labelled_visits
SELECT *, boardings - alightings AS net, abs(boardings - alightings) AS abs_net
FROM (
    SELECT route, direction, grain, label,
           coalesce(sum(boardings), 0)::BIGINT AS boardings, coalesce(sum(alightings), 0)::BIGINT AS alightings
    FROM (
        SELECT *, unnest(['bucket', 'stop', 'date_bucket']) AS grain,
               unnest([bucket, stop_id::VARCHAR, strftime(event_date, '%Y-%m-%d ') || bucket]) AS label
        FROM labelled_visits
        WHERE direction IS NOT NULL
    )
    GROUP BY ALL
)
