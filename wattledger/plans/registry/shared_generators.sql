SELECT plant_id, generator_id, report_year, fuel_type, capacity_mw
FROM load_generators
SEMI JOIN (
    SELECT *, year(report_date) AS report_year FROM load_generator_output WHERE net_mwh IS NOT NULL
) USING (plant_id, generator_id, report_year)
SEMI JOIN infer_units USING (plant_id, generator_id, report_year)
SEMI JOIN build_stack_crosswalk USING (plant_id, generator_id)
