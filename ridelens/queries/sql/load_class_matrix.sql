-- uses: trip_pair_loads
SELECT *, 100 * seated / nullif(seated + standing + crowded, 0) AS pct_seated,
       100 * standing / nullif(seated + standing + crowded, 0) AS pct_standing,
       100 * crowded / nullif(seated + standing + crowded, 0) AS pct_crowded
FROM (
    SELECT route, bin_minutes, bucket, count(*) FILTER (pair_load BETWEEN 0 AND 35) AS seated,
           count(*) FILTER (pair_load BETWEEN 36 AND 49) AS standing, count(*) FILTER (pair_load >= 50) AS crowded
    FROM (
        SELECT route, 30 AS bin_minutes, bucket, pair_load FROM trip_pair_loads
        UNION ALL
        SELECT route, 60, printf('%02d:00', hour), pair_load FROM trip_pair_loads
    )
    GROUP BY ALL
)
