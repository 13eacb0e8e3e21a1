WITH reports AS (
    SELECT * REPLACE (clean_id(generator_id) AS generator_id, as_number(capacity_mw) AS capacity_mw),
        CASE WHEN contains(lower(source_file), 'early_release') THEN 2
            WHEN starts_with(lower(source_file), 'monthly') THEN 3 ELSE 1 END AS maturity,
        coalesce(as_code(status_code), CASE WHEN sheet = 'retired' THEN 'RE' END) AS status_key
    FROM generator_filings
)
SELECT r.* REPLACE (CASE WHEN capacity_mw > 0 THEN capacity_mw END AS capacity_mw),
    ['final', 'provisional', 'monthly_update'][maturity] AS data_maturity, label AS status
FROM reports r
LEFT JOIN code_rules ON rule_set = 'status' AND raw_value = status_key
WHERE plant_id IS NOT NULL AND generator_id IS NOT NULL
