-- uses: weekday_visits
WITH hours AS (
    SELECT route, first(hour ORDER BY riders DESC, hour) AS peak_hour, max(riders)::BIGINT AS hour_boardings,
           avg(dwell) AS mean_hourly_dwell_sec
    FROM (SELECT route, hour, coalesce(sum(boardings), 0) AS riders, avg(dwell_sec) AS dwell
          FROM weekday_visits GROUP BY ALL)
    GROUP BY ALL
), buckets AS (
    SELECT route, first(bucket ORDER BY riders DESC, bucket) AS peak_bucket, max(riders)::BIGINT AS bucket_boardings
    FROM (SELECT route, bucket, coalesce(sum(boardings), 0) AS riders FROM weekday_visits GROUP BY ALL)
    GROUP BY ALL
), stops AS (
    SELECT route, first(stop_id ORDER BY riders DESC, stop_id) AS peak_stop, max(riders)::BIGINT AS stop_boardings
    FROM (SELECT route, stop_id, coalesce(sum(boardings), 0) AS riders FROM weekday_visits GROUP BY ALL)
    GROUP BY ALL
)
SELECT route, peak_hour, hour_boardings, peak_bucket, bucket_boardings, peak_stop, stop_boardings, mean_hourly_dwell_sec
FROM hours JOIN buckets USING (route) JOIN stops USING (route)
