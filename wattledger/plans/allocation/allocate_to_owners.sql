SELECT plant_id, generator_id, report_date, energy_source, owner_id, ownership_type, fraction_owned,
    net_mwh * fraction_owned AS net_mwh, fuel_mmbtu * fraction_owned AS fuel_mmbtu,
    elec_mmbtu * fraction_owned AS elec_mmbtu
FROM allocate_by_generator_fuel JOIN ownership_variants USING (plant_id, generator_id)
WHERE report_year = year(report_date)
