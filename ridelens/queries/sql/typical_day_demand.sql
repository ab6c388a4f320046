-- uses: typical_days
SELECT route, direction, bucket, statistic, value
FROM typical_days UNPIVOT (value FOR statistic IN (med_boardings, p90_boardings, med_alightings, p90_alightings))
