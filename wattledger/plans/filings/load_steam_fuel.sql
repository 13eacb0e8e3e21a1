WITH cells AS (
    SELECT filer_id, report_year, plant_axis, fuel_axis, concept, max(value) AS written
    FROM extract_filing_facts
    WHERE plant_axis IS NOT NULL AND fuel_axis IS NOT NULL
        AND start_date = make_date(report_year, 1, 1) AND end_date = make_date(report_year, 12, 31)
    GROUP BY ALL
), pivoted AS (
    SELECT filer_id, report_year, plant_axis, fuel_axis, map(list(concept), list(written)) AS texts,
        map(list(concept), list(as_number(written))) AS numbers
    FROM cells
    GROUP BY ALL
), records AS (
    SELECT record_id, filer_id, report_year, folded(row_text) AS plant_name, fuel_kind, fuel_unit, fuel_quantity,
        cost_per_unit, fuel_heat_btu, cost_per_mmbtu
    FROM convert_legacy_archives
    WHERE schedule = 'fuel' AND report_period = 12
    UNION ALL
    SELECT concat_ws('_', 'xml', report_year, filer_id, plant_axis || '|' || fuel_axis), filer_id, report_year,
        folded(plant_axis), fuel_axis, texts['fuel_unit'], numbers['fuel_quantity'], numbers['cost_per_unit'],
        numbers['fuel_heat_btu'], numbers['cost_per_mmbtu']
    FROM pivoted
)
SELECT record_id, filer_id, report_year, plant_name, kind.clean_value AS fuel_kind, standard.clean_value AS fuel_unit,
    fuel_quantity * standard.factor AS fuel_quantity, cost_per_unit / nullif(standard.factor, 0) AS cost_per_unit,
    fuel_heat_btu / 1000000 AS mmbtu_per_unit, cost_per_mmbtu
FROM records r
JOIN code_rules kind ON kind.rule_set = 'fuel_kind' AND kind.raw_value = folded(r.fuel_kind)
LEFT JOIN code_rules unit ON unit.rule_set = 'fuel_unit' AND unit.raw_value = folded(r.fuel_unit)
LEFT JOIN code_rules standard
    ON standard.rule_set = 'unit_factor' AND standard.raw_value = kind.clean_value || '|' || unit.clean_value
WHERE plant_name != '' AND kind.clean_value != 'other'
