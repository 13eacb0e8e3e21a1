SELECT v.*, capacity_mw * fraction_owned AS capacity_mw, capacity_eoy_mw * fraction_owned AS capacity_eoy_mw,
    net_mwh * fraction_owned AS net_mwh, fuel_mmbtu * fraction_owned AS fuel_mmbtu,
    fuel_cost * fraction_owned AS fuel_cost, heat_rate
FROM ownership_variants v JOIN generator_measures USING (plant_id, generator_id, report_year)
