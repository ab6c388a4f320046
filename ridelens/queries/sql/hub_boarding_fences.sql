-- uses: labelled_visits
SELECT route, stop_role, quantile_cont(boardings, 0.25) AS q1, quantile_cont(boardings, 0.75) AS q3,
       q3 - q1 AS iqr, q3 + 1.5 * iqr AS fence
FROM labelled_visits
WHERE direction = 'Outbound'
GROUP BY route, stop_role
