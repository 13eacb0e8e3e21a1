SELECT record_id, plant_class, filer_id, filer_name, utility_id, report_year, plant_name, capacity_mw, net_mwh,
    net_mwh / nullif(8760 * capacity_mw, 0) AS capacity_factor, opex_fuel / nullif(net_mwh, 0) AS fuel_cost_per_mwh,
    opex_total - coalesce(opex_fuel, 0) AS opex_nonfuel,
    CASE WHEN net_mwh > 0 THEN opex_nonfuel / net_mwh END AS nonfuel_cost_per_mwh
FROM (
    SELECT *, 'steam' AS plant_class FROM load_steam_plants
    UNION ALL BY NAME SELECT *, 'small' AS plant_class FROM load_small_plants
)
LEFT JOIN build_filer_dimension USING (filer_id)
