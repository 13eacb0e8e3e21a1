SELECT DISTINCT plant_id, generator_id, report_year, unit_id FROM infer_units
