-- uses: daily_ridership
SELECT *, (sum(boardings) OVER w)::BIGINT AS month_boardings, count(*) OVER w AS month_service_days,
       month_boardings / month_service_days AS month_daily_mean
FROM daily_ridership
WHERE isodow(event_date) <= 5 AND event_date NOT IN (SELECT holiday_date FROM holidays)
WINDOW w AS (PARTITION BY route, date_trunc('month', event_date))
