WITH operating AS (
    SELECT plant_id, year(report_date)::INT AS report_year, sum(total_fuel_cost) AS fuel_cost, sum(net_mwh) AS net_mwh
    FROM generator_marginal_cost
    GROUP BY ALL
), financial AS (
    SELECT plant_id, report_year, sum(opex_total - coalesce(opex_fuel, 0)) AS nonfuel_cost
    FROM load_steam_plants JOIN build_plant_crosswalk USING (filer_id, plant_name)
    WHERE plant_id IS NOT NULL
    GROUP BY ALL
)
SELECT plant_id, report_year,
    CASE WHEN f.plant_id IS NULL THEN 'operating_only' WHEN o.plant_id IS NULL THEN 'financial_only' ELSE 'both' END
        AS matched,
    fuel_cost, nonfuel_cost, list_sum([fuel_cost, nonfuel_cost]) AS total_cost, net_mwh,
    total_cost / nullif(net_mwh, 0) AS cost_per_mwh
FROM operating o FULL JOIN financial f USING (plant_id, report_year)
