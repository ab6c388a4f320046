-- uses: weekday_visits
SELECT route, stop_id, direction, stop_name, boardings,
       boardings / nullif(sum(boardings) OVER side, 0) AS stop_share,
       sum(boardings) OVER side / nullif(sum(boardings) OVER (PARTITION BY route), 0) AS direction_share
FROM (
    SELECT route, stop_id, direction, coalesce(sum(boardings), 0)::BIGINT AS boardings
    FROM weekday_visits
    WHERE direction IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN stop_inventory USING (stop_id)
WINDOW side AS (PARTITION BY route, direction)
