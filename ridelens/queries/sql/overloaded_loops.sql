-- uses: hub_loops
SELECT * FROM hub_loops WHERE hub_load > 65
