WITH children AS (
    SELECT 'generator_filings' AS child_table, 'plant' AS key_kind, plant_id::VARCHAR AS orphan_key
    FROM generator_filings
    UNION ALL SELECT 'generator_links', 'plant', plant_id::VARCHAR FROM generator_links
    UNION ALL SELECT 'monthly_sheets', 'plant', plant_id::VARCHAR FROM monthly_sheets
    UNION ALL SELECT 'fuel_receipts', 'plant', plant_id::VARCHAR FROM fuel_receipts
    UNION ALL SELECT 'generator_links', 'generator', plant_id || '|' || clean_id(generator_id) FROM generator_links
    UNION ALL SELECT 'monthly_sheets', 'generator', plant_id || '|' || clean_id(generator_id) FROM monthly_sheets
    UNION ALL SELECT 'monthly_sheets', 'energy_source', as_code(energy_source) FROM monthly_sheets
    UNION ALL SELECT 'fuel_receipts', 'energy_source', as_code(energy_source) FROM fuel_receipts
), parents AS (
    SELECT 'plant' AS key_kind, plant_id::VARCHAR AS orphan_key FROM plant_filings
    UNION SELECT 'generator', plant_id || '|' || clean_id(generator_id) FROM generator_filings
    UNION SELECT rule_set, raw_value FROM code_rules WHERE rule_set = 'energy_source'
)
SELECT child_table, key_kind, orphan_key, count(*) AS row_count
FROM children ANTI JOIN parents USING (key_kind, orphan_key)
WHERE orphan_key IS NOT NULL
GROUP BY ALL
