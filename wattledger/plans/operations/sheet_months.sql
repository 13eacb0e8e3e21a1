WITH distinct_rows AS (
    SELECT DISTINCT * FROM monthly_sheets WHERE plant_id IS NOT NULL
), cells AS (
    SELECT row_id, sheet, plant_id, prime_mover, energy_source, generator_id, boiler_id, nuclear_unit_id,
        make_date(report_year, unnest(range(1, 13))::INT, 1) AS report_date,
        unnest(list_value(*COLUMNS('^fuel_units_'))) AS units,
        unnest(list_value(*COLUMNS('^mmbtu_per_unit_'))) AS content,
        unnest(list_value(*COLUMNS('^fuel_mmbtu_'))) AS heat,
        unnest(list_value(*COLUMNS('^elec_mmbtu_'))) AS electric_heat,
        unnest(list_value(*COLUMNS('^net_mwh_'))) AS power
    FROM distinct_rows
)
SELECT row_id, sheet, plant_id, report_date, mover.clean_value AS prime_mover, fuel.clean_value AS energy_source,
    fuel.label AS fuel_type, clean_id(generator_id) AS generator_id, clean_id(boiler_id) AS boiler_id,
    clean_id(nuclear_unit_id) AS nuclear_unit_id, as_number(units) AS fuel_units, as_number(content) AS mmbtu_per_unit,
    as_number(heat) AS fuel_mmbtu, as_number(electric_heat) AS elec_mmbtu, as_number(power) AS net_mwh
FROM cells c
LEFT JOIN code_rules mover ON mover.rule_set = 'prime_mover' AND mover.raw_value = as_code(c.prime_mover)
LEFT JOIN code_rules fuel ON fuel.rule_set = 'energy_source' AND fuel.raw_value = as_code(c.energy_source)
