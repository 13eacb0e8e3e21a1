SELECT plant_id, generator_id, report_date, energy_source, sum(fuel_mmbtu * share) AS fuel_mmbtu
FROM boiler_fuel_shares
WHERE generator_id IS NOT NULL
GROUP BY ALL
