SELECT table_name, row_id, plant_id, report_year, trimmed(plant_name) AS plant_name, as_code(state) AS state, utility_id
FROM (
    SELECT 'plant_filings' AS table_name, row_id, plant_id, report_year, plant_name, state, utility_id
    FROM plant_filings
    UNION SELECT 'generator_filings', row_id, plant_id, report_year, plant_name, state, utility_id
    FROM generator_filings
    UNION SELECT 'monthly_sheets', row_id, plant_id, report_year, plant_name, state, NULL FROM monthly_sheets
    UNION SELECT 'fuel_receipts', row_id, plant_id, report_year, plant_name, state, NULL FROM fuel_receipts
)
WHERE plant_id IS NOT NULL
