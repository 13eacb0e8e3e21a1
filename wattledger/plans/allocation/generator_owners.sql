SELECT plant_id, generator_id, report_year, coalesce(owner_id, utility_id, -1) AS owner_id,
    coalesce(fraction_owned, 1) AS fraction
FROM load_generators LEFT JOIN load_ownership USING (plant_id, generator_id, report_year)
