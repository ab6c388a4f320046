-- uses: weekday_visits
WITH named AS (
    SELECT *, (isodow(event_date) - 1)::INTEGER AS weekday_num, dayname(event_date) AS weekday FROM weekday_visits
)
SELECT route, weekday_num, bucket, weekday, coalesce(sum(boardings), 0)::BIGINT AS boardings, days,
       coalesce(sum(boardings), 0) / days AS avg_boardings
FROM named
JOIN (SELECT route, weekday_num, count(DISTINCT event_date) AS days FROM named GROUP BY ALL) USING (route, weekday_num)
GROUP BY route, weekday_num, bucket, weekday, days
