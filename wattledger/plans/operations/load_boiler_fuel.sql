SELECT plant_id, boiler_id, coalesce(m.prime_mover, 'UNK') AS prime_mover, energy_source, report_date, fuel_units,
    mmbtu_per_unit, fuel_units * mmbtu_per_unit AS fuel_mmbtu
FROM sheet_months m
WHERE sheet = 'boiler' AND boiler_id IS NOT NULL AND energy_source IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY plant_id, boiler_id, coalesce(m.prime_mover, 'UNK'), energy_source, report_date
    ORDER BY coalesce(fuel_units, 0) = 0 AND coalesce(mmbtu_per_unit, 0) = 0, row_id DESC) = 1
