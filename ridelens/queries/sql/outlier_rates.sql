-- uses: hub_boarding_fences
SELECT route, coalesce(v.stop_role, 'all') AS stop_role, coalesce(v.bucket, 'all') AS bucket, count(*) AS visits,
       count(*) FILTER (boardings > fence) AS outliers, outliers / max(days) AS per_day
FROM (
    SELECT *, count(DISTINCT event_date) OVER (PARTITION BY route) AS days
    FROM labelled_visits JOIN hub_boarding_fences USING (route, stop_role)
) v
WHERE arrival BETWEEN 14 * 3600 AND 16 * 3600
GROUP BY route, ROLLUP (v.stop_role, v.bucket)
