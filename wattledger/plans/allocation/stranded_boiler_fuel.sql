SELECT plant_id, boiler_id, prime_mover, energy_source, report_date, fuel_mmbtu
FROM boiler_fuel_shares
WHERE generator_id IS NULL
