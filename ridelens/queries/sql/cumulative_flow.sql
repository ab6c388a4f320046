-- uses: labelled_visits
SELECT route, bucket, boardings, alightings, boardings - alightings AS net, avg_boardings, avg_alightings,
       avg_boardings - avg_alightings AS avg_net, (sum(boardings) OVER w)::BIGINT AS cum_boardings,
       (sum(boardings - alightings) OVER w)::BIGINT AS cum_net,
       if(avg_net IS NULL, NULL, sum(avg_boardings - avg_alightings) OVER w) AS cum_avg_net
FROM (
    SELECT route, bucket, coalesce(sum(boardings), 0)::BIGINT AS boardings,
           coalesce(sum(alightings), 0)::BIGINT AS alightings,
           avg(boardings) AS avg_boardings, avg(alightings) AS avg_alightings
    FROM labelled_visits
    WHERE direction = 'Outbound'
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY route ORDER BY bucket)
