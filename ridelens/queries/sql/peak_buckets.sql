-- uses: cumulative_flow
SELECT route, bucket, boardings, alightings, abs(net) AS abs_net,
       boardings >= quantile_cont(boardings, 0.75) OVER w AS high_boardings,
       alightings >= quantile_cont(alightings, 0.75) OVER w AS high_alightings,
       abs(net) >= quantile_cont(abs(net), 0.75) OVER w AS high_net,
       abs(net) <= quantile_cont(abs(net), 0.25) OVER w AS low_net
FROM cumulative_flow
WINDOW w AS (PARTITION BY route)
