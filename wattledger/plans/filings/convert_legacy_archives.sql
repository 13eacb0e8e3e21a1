WITH latest AS (
    SELECT * FROM schedule_rows
    WHERE filer_id IS NOT NULL AND report_period IS NOT NULL AND supplement IS NOT NULL AND row_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY schedule, filer_id, report_year, report_period, supplement, row_no ORDER BY row_id DESC) = 1
)
SELECT concat_ws('_', schedule, report_year, report_period, filer_id, supplement, row_no) AS record_id, row_id,
    schedule,
    filer_id, report_year, report_period, supplement, row_no,
    CASE WHEN raw_value IS NULL THEN row_text ELSE clean_value END AS row_text,
    plant_kind, construction_kind, fuel_kind, fuel_unit,
    try_cast(regexp_extract(regexp_replace(COLUMNS([
        'year_built', 'capacity_mw', 'net_kwh', 'capex_land', 'capex_structures', 'capex_equipment', 'opex_fuel',
        'opex_total', 'fuel_quantity', 'fuel_heat_btu', 'cost_per_unit', 'cost_per_mmbtu', 'start_balance',
        'additions', 'retirements', 'end_balance', 'amount'
    ]), '^[\s\v*]*\.[\s\v*]*$', '0'), '[+-]?(\d+\.?\d*|\.\d+)') AS DOUBLE),
    mapped_utility_id, mapped_plant_id, label_level, label_generator
FROM latest
LEFT JOIN code_rules ON rule_set = 'patch' AND raw_value = concat_ws('|', schedule, filer_id, report_year, supplement,
    row_no)
