-- uses: clean_pings
SELECT upper(strftime(event_date, '%Y-%b')) AS month_label, count(*) AS pings,
       min(event_date + to_seconds(event_time)) AS first_ts, max(event_date + to_seconds(event_time)) AS last_ts,
       coalesce(sum(boardings), 0)::BIGINT AS boardings
FROM clean_pings
WHERE year(event_date) = 2026
GROUP BY ALL
