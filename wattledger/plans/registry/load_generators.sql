SELECT plant_id, generator_id, report_year, data_maturity, utility_id, trimmed(unit_code) AS unit_code,
    mover.clean_value AS prime_mover, mover.label AS account, trimmed(technology) AS technology, status, capacity_mw,
    fuel_1.clean_value AS energy_source_1, fuel_2.clean_value AS energy_source_2,
    fuel_3.clean_value AS energy_source_3, fuel_1.label AS fuel_type,
    CASE WHEN operating_month BETWEEN 1 AND 12 AND operating_year BETWEEN 1850 AND 2100
        THEN make_date(operating_year, operating_month, 1) END AS operating_date,
    CASE WHEN retirement_month BETWEEN 1 AND 12 AND retirement_year BETWEEN 1850 AND 2100
        THEN make_date(retirement_year, retirement_month, 1) END AS retirement_date,
    CASE as_code(duct_burners) WHEN 'Y' THEN true WHEN 'N' THEN false WHEN 'X' THEN false END AS duct_burners
FROM generator_reports g
LEFT JOIN code_rules mover ON mover.rule_set = 'prime_mover' AND mover.raw_value = as_code(g.prime_mover)
LEFT JOIN code_rules fuel_1 ON fuel_1.rule_set = 'energy_source' AND fuel_1.raw_value = as_code(g.energy_source_1)
LEFT JOIN code_rules fuel_2 ON fuel_2.rule_set = 'energy_source' AND fuel_2.raw_value = as_code(g.energy_source_2)
LEFT JOIN code_rules fuel_3 ON fuel_3.rule_set = 'energy_source' AND fuel_3.raw_value = as_code(g.energy_source_3)
QUALIFY row_number() OVER (
    PARTITION BY plant_id, generator_id, report_year ORDER BY maturity, published_at DESC, row_id DESC) = 1
