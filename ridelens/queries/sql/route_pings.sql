-- Pings with the profile of each route that their run belongs to.
SELECT route, dummy_in, dummy_out, pings.*
FROM pings JOIN route_profiles ON run_low < run_id AND run_id < run_high
