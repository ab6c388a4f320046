-- uses: morning_lot_visits
SELECT route,
       row_number() OVER (PARTITION BY route ORDER BY boardings DESC, event_date, bus_id, run_id)::INTEGER AS rank,
       event_date, bus_id, run_id, boardings
FROM (
    SELECT route, event_date, bus_id, run_id, coalesce(sum(boardings), 0)::BIGINT AS boardings
    FROM morning_lot_visits
    GROUP BY ALL
)
QUALIFY rank <= 10
