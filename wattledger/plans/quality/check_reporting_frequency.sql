WITH reported AS (
    SELECT 'load_fuel_totals' AS reporter, report_date FROM load_fuel_totals WHERE net_mwh IS NOT NULL
    UNION SELECT 'load_generator_output', report_date FROM load_generator_output WHERE net_mwh IS NOT NULL
    UNION SELECT 'load_boiler_fuel', report_date FROM load_boiler_fuel WHERE fuel_units IS NOT NULL
    UNION SELECT 'load_fuel_receipts', report_date FROM clean_receipts WHERE fuel_units IS NOT NULL
), expected AS (
    SELECT unnest(['load_fuel_totals', 'load_generator_output', 'load_boiler_fuel', 'load_fuel_receipts']) AS table_name,
        report_year
    FROM (SELECT DISTINCT report_year FROM generator_filings)
)
SELECT table_name, report_year, count(report_date) AS months,
    CASE WHEN report_year NOT BETWEEN 2018 AND 2021 THEN 'not_covered' WHEN months = 12 THEN 'complete'
        WHEN months = 0 THEN 'missing' ELSE 'incomplete' END AS status,
    CASE WHEN report_year BETWEEN 2018 AND 2021 THEN months = 12 END AS passed
FROM expected LEFT JOIN reported ON reporter = table_name AND year(report_date) = report_year
GROUP BY 1, 2
