-- uses: report_figures
SELECT route, section, band, metric,
       max(value) FILTER (year_month = '2026-01') AS value_jan,
       max(value) FILTER (year_month = '2026-02') AS value_feb,
       max(value) FILTER (year_month = '2026-03') AS value_mar,
       max(value) FILTER (year_month = '2026-04') AS value_apr,
       max(value) FILTER (year_month = '2026-05') AS value_may,
       max(value) FILTER (year_month = '2026-06') AS value_jun,
       max(value) FILTER (year_month = '2026-07') AS value_jul,
       max(value) FILTER (year_month = '2026-08') AS value_aug,
       max(value) FILTER (year_month = '2026-09') AS value_sep,
       max(value) FILTER (year_month = '2026-10') AS value_oct,
       max(value) FILTER (year_month = '2026-11') AS value_nov,
       max(value) FILTER (year_month = '2026-12') AS value_dec,
       sum(value) FILTER (section IN ('capacity', 'total') OR metric = 'loops') AS year_total
FROM report_figures
WHERE year_month LIKE '2026-%'
GROUP BY route, section, band, metric
