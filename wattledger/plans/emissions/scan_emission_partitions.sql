WITH chosen AS (
    SELECT plant_id, state FROM load_generators LEFT JOIN harvest_plants USING (plant_id)
    WHERE report_year = 2021 AND status = 'existing' AND fuel_type = 'coal'
)
SELECT monitor_plant_id, stack_id, utc_time, plant_id, state, gross_load_mw, heat_mmbtu, co2_tons
FROM load_hourly_emissions
WHERE report_year = 2021 AND state IN (SELECT state FROM chosen) AND plant_id IN (SELECT plant_id FROM chosen)
