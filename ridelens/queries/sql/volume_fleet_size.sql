-- uses: demand_features
SELECT route, hour, avg_boardings_per_day, greatest(ceil(avg_boardings_per_day / 150), 1)::BIGINT AS buses_needed,
       active_runs
FROM demand_features
