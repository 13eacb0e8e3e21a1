WITH totals AS (
    SELECT plant_id, year(report_date) AS report_year, prime_mover, energy_source,
        CASE WHEN count(fuel_units) = count(*) THEN sum(fuel_units) END AS fuel_units,
        CASE WHEN count(fuel_mmbtu) = count(*) THEN sum(fuel_mmbtu) END AS fuel_mmbtu,
        CASE WHEN count(net_mwh) = count(*) THEN sum(net_mwh) END AS net_mwh
    FROM load_fuel_totals
    GROUP BY 1, 2, 3, 4
), operators AS (
    SELECT plant_id, report_year, utility_id FROM load_plants WHERE utility_id IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY 10 * count(*) > 7 * sum(count(*)) OVER (PARTITION BY plant_id, report_year)
)
SELECT plant_id, make_date(report_year, 1, 1) AS report_date, prime_mover, energy_source, plant_name, state, utility_id,
    utility_name, fuel_units, fuel_mmbtu, net_mwh, fuel_mmbtu / nullif(fuel_units, 0) AS mmbtu_per_unit
FROM totals
LEFT JOIN harvest_plants USING (plant_id)
LEFT JOIN operators USING (plant_id, report_year)
LEFT JOIN harvest_utilities USING (utility_id)
