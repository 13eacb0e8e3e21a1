WITH plants AS (
    SELECT v.*, plant_kind, list_sum([capex_land, capex_structures, capex_equipment]) AS capital
    FROM load_steam_plants JOIN filing_plant_view v USING (record_id)
)
SELECT 'capacity_mw' AS measure, 'all' AS subset, report_year, capacity_mw AS x, 1 AS weight FROM plants
UNION ALL SELECT 'capacity_mw', 'steam', report_year, capacity_mw, 1 FROM plants WHERE plant_kind = 'steam'
UNION ALL SELECT 'capex_per_mw', 'all', report_year, capital / nullif(capacity_mw, 0), capacity_mw FROM plants
UNION ALL SELECT 'fuel_cost_per_mwh', 'all', report_year, fuel_cost_per_mwh, net_mwh
    FROM plants WHERE fuel_cost_per_mwh > 0
UNION ALL SELECT 'nonfuel_cost_per_mwh', 'all', report_year, nonfuel_cost_per_mwh, net_mwh
    FROM plants WHERE nonfuel_cost_per_mwh > 0
UNION ALL SELECT 'capacity_factor', 'all', report_year, capacity_factor, 1 FROM plants WHERE capacity_factor > 0.05
UNION ALL SELECT unnest(['mmbtu_per_unit', 'cost_per_mmbtu', 'cost_per_unit']), fuel_kind, report_year,
    unnest([mmbtu_per_unit, cost_per_mmbtu, cost_per_unit]),
    unnest([fuel_quantity, fuel_quantity * mmbtu_per_unit, fuel_quantity])
    FROM repair_fuel_units
