WITH allocated AS (
    SELECT plant_id, generator_id, year(report_date) AS report_year, sum(net_mwh) AS net_mwh,
        sum(fuel_mmbtu) AS fuel_mmbtu
    FROM allocate_to_generators
    GROUP BY ALL
), costs AS (
    SELECT plant_id, generator_id, year(report_date) AS report_year, sum(total_fuel_cost) AS fuel_cost
    FROM generator_marginal_cost
    GROUP BY ALL
)
SELECT plant_id, generator_id, report_year, capacity_mw,
    CASE WHEN status = 'existing' THEN capacity_mw ELSE 0 END AS capacity_eoy_mw, net_mwh, fuel_mmbtu, fuel_cost,
    CASE WHEN net_mwh > 0.001 THEN fuel_mmbtu / net_mwh END AS heat_rate
FROM load_generators
LEFT JOIN allocated USING (plant_id, generator_id, report_year)
LEFT JOIN costs USING (plant_id, generator_id, report_year)
