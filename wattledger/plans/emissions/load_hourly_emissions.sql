WITH mappings AS (
    SELECT monitor_plant_id, stack_id, min(plant_id) AS mapped, count(DISTINCT plant_id) AS plants
    FROM clean_links
    WHERE sheet = 'crosswalk'
    GROUP BY ALL
)
SELECT monitor_plant_id, stack_id, local_day + to_hours(op_hour - utc_offset) AS utc_time, plant_id,
    year(local_day)::INT AS report_year, state, op_time,
    CASE WHEN gross_load_mw > 2000 THEN gross_load_mw / 1000 ELSE gross_load_mw END AS gross_load_mw,
    steam_load_klbs, heat_mmbtu, so2_lbs, nox_lbs, co2_tons, so2_flag, nox_flag, co2_flag
FROM latest_readings
LEFT JOIN mappings USING (monitor_plant_id, stack_id)
JOIN assign_plant_timezones ON plant_id = coalesce(mapped, monitor_plant_id)
WHERE coalesce(plants, 0) < 2 AND utc_offset IS NOT NULL
