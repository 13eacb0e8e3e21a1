WITH power AS (
    SELECT plant_id, unit_id, report_date, sum(net_mwh) AS net_mwh
    FROM load_generator_output JOIN generator_units USING (plant_id, generator_id)
    WHERE report_year = year(report_date)
    GROUP BY ALL
), heat AS (
    SELECT plant_id, unit_id, report_date, sum(fuel_mmbtu) AS fuel_mmbtu
    FROM load_boiler_fuel
    JOIN (SELECT DISTINCT plant_id, boiler_id, report_year, unit_id FROM infer_units) USING (plant_id, boiler_id)
    WHERE report_year = year(report_date)
    GROUP BY ALL
)
SELECT *, fuel_mmbtu / nullif(net_mwh, 0) AS heat_rate FROM power JOIN heat USING (plant_id, unit_id, report_date)
