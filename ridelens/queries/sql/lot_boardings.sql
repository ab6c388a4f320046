-- uses: labelled_visits
SELECT route, hour // 6 AS daypart, bucket, stop_id, stop_role, count(*) AS visits, avg(boardings) AS avg_boardings
FROM labelled_visits
WHERE direction = 'Inbound'
GROUP BY ALL
