-- uses: typical_days
SELECT * EXCLUDE (direction),
       ceil(round(greatest(p90_boardings, p90_alightings), 1) / 51)::BIGINT AS required_buses,
       30 / greatest(required_buses, 1) AS headway_min
FROM typical_days
WHERE direction = 'Outbound'
