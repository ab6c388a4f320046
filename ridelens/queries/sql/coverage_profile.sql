-- uses: stop_visits
SELECT route, count(*) AS visits, min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_date) AS dates, count(*) - count(boardings) AS null_boardings,
       count(*) - count(alightings) AS null_alightings, count(*) - count(max_load) AS null_max_load,
       count(*) - count(dest) AS null_dest
FROM stop_visits
GROUP BY ALL
