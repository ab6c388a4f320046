WITH RECURSIVE located AS (
    SELECT * FROM stop_inventory WHERE isfinite(latitude) AND isfinite(longitude)
), links AS (
    SELECT a.stop_id, b.stop_id AS other
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
    WHERE a.stop_id <> b.stop_id
      AND sqrt(pow(a.latitude - b.latitude, 2) + pow(a.longitude - b.longitude, 2)) < 0.001
), reachable AS (
    SELECT stop_id, other FROM links
    UNION
    SELECT reachable.stop_id, links.other FROM reachable JOIN links ON links.stop_id = reachable.other
)
SELECT stop_id, neighbours, min(other) AS group_id, count(*) AS group_size
FROM reachable JOIN (SELECT stop_id, count(*) AS neighbours FROM links GROUP BY ALL) USING (stop_id)
GROUP BY ALL
