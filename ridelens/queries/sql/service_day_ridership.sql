-- uses: labelled_visits
SELECT route, year_month,
       coalesce(sum(boardings) FILTER (kind = 'service'), 0)::BIGINT AS service_boardings,
       count(DISTINCT event_date) FILTER (kind = 'service') AS service_days,
       service_boardings / nullif(service_days, 0) AS daily_mean,
       coalesce(sum(boardings) FILTER (kind = 'weekend'), 0)::BIGINT AS weekend_boardings,
       coalesce(sum(boardings) FILTER (kind = 'holiday'), 0)::BIGINT AS holiday_boardings,
       service_boardings + weekend_boardings + holiday_boardings AS total_boardings
FROM (
    SELECT *, CASE WHEN isodow(event_date) > 5 THEN 'weekend'
                   WHEN event_date IN (SELECT holiday_date FROM holidays) THEN 'holiday' ELSE 'service' END AS kind
    FROM labelled_visits
)
GROUP BY route, year_month
