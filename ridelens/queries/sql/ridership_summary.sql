-- uses: weekday_visits
SELECT route, year_month, coalesce(sum(boardings), 0)::BIGINT AS month_boardings,
       count(DISTINCT event_date) AS month_service_days, month_boardings / month_service_days AS month_daily_mean
FROM weekday_visits
WHERE event_date NOT IN (SELECT holiday_date FROM holidays)
GROUP BY route, year_month
