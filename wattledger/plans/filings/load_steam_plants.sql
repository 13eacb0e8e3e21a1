WITH cells AS (
    SELECT filer_id, report_year, folded(plant_axis) AS plant_name, concept, max(value) AS written
    FROM extract_filing_facts
    WHERE plant_axis IS NOT NULL AND fuel_axis IS NULL AND end_date = make_date(report_year, 12, 31)
        AND (start_date IS NULL OR start_date = make_date(report_year, 1, 1))
    GROUP BY ALL
), pivoted AS (
    SELECT filer_id, report_year, plant_name, map(list(concept), list(written)) AS texts,
        map(list(concept), list(as_number(written))) AS numbers
    FROM cells
    GROUP BY ALL
), records AS (
    SELECT record_id, 'legacy' AS era, filer_id, report_year, folded(row_text) AS plant_name, plant_kind,
        construction_kind, year_built, capacity_mw AS capacity, net_kwh, capex_land, capex_structures, capex_equipment,
        opex_fuel, opex_total, mapped_plant_id
    FROM convert_legacy_archives
    WHERE schedule = 'steam' AND report_period = 12
    UNION ALL
    SELECT concat_ws('_', 'xml', report_year, filer_id, plant_name), 'xml', filer_id, report_year, plant_name,
        texts['plant_kind'], texts['construction_kind'], numbers['year_built'], numbers['capacity_mw'],
        numbers['net_kwh'],
        numbers['capex_land'], numbers['capex_structures'], numbers['capex_equipment'], numbers['opex_fuel'],
        numbers['opex_total'], NULL
    FROM pivoted
)
SELECT record_id, era, filer_id, report_year, plant_name, kind.clean_value AS plant_kind,
    build.clean_value AS construction_kind,
    CASE WHEN trunc(year_built) BETWEEN 1850 AND report_year THEN trunc(year_built)::INT END AS year_built,
    CASE WHEN capacity BETWEEN 0 AND 4000 THEN capacity END AS capacity_mw, net_kwh / 1000 AS net_mwh,
    capex_land, capex_structures, capex_equipment, opex_fuel, opex_total, mapped_plant_id
FROM records r
LEFT JOIN code_rules kind ON kind.rule_set = 'plant_kind' AND kind.raw_value = folded(r.plant_kind)
LEFT JOIN code_rules build ON build.rule_set = 'construction_kind' AND build.raw_value = folded(r.construction_kind)
WHERE plant_name NOT IN ('', '0', '-', 'not applicable') AND (capacity_mw != 0 OR net_kwh != 0 OR capex_land != 0
    OR capex_structures != 0 OR capex_equipment != 0 OR opex_fuel != 0 OR opex_total != 0)
