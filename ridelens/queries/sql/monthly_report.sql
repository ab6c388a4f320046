-- uses: report_figures
SELECT route, section, band, metric, value FROM report_figures WHERE year_month = '2026-03'
