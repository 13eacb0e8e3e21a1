SELECT plant_id, generator_id, report_year, plant_name, state, utility_id, utility_name, authority_code, unit_id,
    status,
    prime_mover, fuel_type, coalesce(g.technology, h.technology) AS technology, capacity_mw, h.operating_date,
    count(DISTINCT fuel_type) OVER (PARTITION BY plant_id, report_year) AS fuel_type_count
FROM load_generators g
LEFT JOIN harvest_plants USING (plant_id)
LEFT JOIN harvest_utilities USING (utility_id)
LEFT JOIN harvest_generators h USING (plant_id, generator_id)
LEFT JOIN fill_authority_codes USING (plant_id, report_year)
LEFT JOIN generator_units USING (plant_id, generator_id, report_year)
