-- uses: headways, headway_bands
SELECT route, event_date, band, count(*) AS headways, count(*) FILTER (headway_min <= target) AS headways_met,
       avg((headway_min <= target)::INTEGER) AS met
FROM headways JOIN headway_bands ON arrival // 60 BETWEEN first_minute AND last_minute
GROUP BY ALL
