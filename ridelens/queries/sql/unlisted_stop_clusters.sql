-- uses: matched_pings
WITH RECURSIVE strays AS (
    SELECT DISTINCT route, source_file, source_row, event_date, latitude, longitude,
           floor(latitude * 2000)::BIGINT AS y, floor(longitude * 2000)::BIGINT AS x
    FROM matched_pings
    WHERE stop_id IS NULL AND (boardings > 0 OR alightings > 0)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), cells AS (
    SELECT DISTINCT route, y, x FROM strays
), reachable AS (
    SELECT route, y, x, y AS to_y, x AS to_x FROM cells
    UNION
    SELECT r.route, r.y, r.x, c.y, c.x
    FROM reachable r JOIN cells c ON c.route = r.route AND abs(c.y - r.to_y) <= 1 AND abs(c.x - r.to_x) <= 1
), named AS (
    SELECT route, y, x, min([to_y, to_x]) AS first_cell FROM reachable GROUP BY ALL
)
SELECT route, first_cell[1] AS cell_lat, first_cell[2] AS cell_lon, count(DISTINCT (y, x)) AS cells,
       count(*) AS pings, count(DISTINCT event_date) AS dates, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM strays JOIN named USING (route, y, x)
GROUP BY ALL
