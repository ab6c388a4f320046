-- uses: trip_summary
SELECT route, count(*) AS trips, count(*) FILTER (is_complete) AS complete_trips,
       max(boardings) FILTER (is_complete) AS max_complete_boardings
FROM trip_summary
GROUP BY ALL
