WITH records AS (
    SELECT *, texts['row_text'] AS row_text, texts['plant_kind'] AS kind, texts['construction_kind'] AS construction,
        trunc(figures['year_built']) AS built
    FROM detail_cells WHERE schedule IN ('hydro', 'pumped_storage')
), plants AS (
    SELECT record_id, era, filer_id, report_year, schedule, folded(row_text) AS plant_name,
        figures['project_no'] AS project_no, k.clean_value AS plant_kind, c.clean_value AS construction_kind,
        CASE WHEN built BETWEEN 1850 AND report_year THEN built END AS year_built,
        figures['capacity_mw'] AS capacity_mw, figures['net_kwh'] / 1000 AS net_mwh,
        figures['pumping_kwh'] / 1000 AS pumping_mwh, figures['capex_total'] AS capex_total,
        figures['capex_per_kw'] * 1000 AS capex_per_mw, figures['opex_total'] AS opex_total,
        figures['opex_per_kwh'] * 1000 AS opex_per_mwh
    FROM records
    LEFT JOIN detail_rules k ON k.rule_set = 'hydro_kind' AND k.raw_value = folded(kind)
    LEFT JOIN code_rules c ON c.rule_set = 'construction_kind' AND c.raw_value = folded(construction)
)
SELECT * FROM plants
WHERE plant_name NOT IN ('0', '-', 'not applicable', '') AND (year_built != 0 OR capacity_mw != 0 OR net_mwh != 0
    OR pumping_mwh != 0 OR capex_total != 0 OR capex_per_mw != 0 OR opex_total != 0 OR opex_per_mwh != 0)
