SELECT 'load_generators' AS table_name, count(*) AS row_count FROM load_generators
UNION ALL SELECT 'load_ownership', count(*) FROM load_ownership
UNION ALL SELECT 'load_fuel_totals', count(*) FROM load_fuel_totals
UNION ALL SELECT 'load_generator_output', count(*) FROM load_generator_output
UNION ALL SELECT 'load_boiler_fuel', count(*) FROM load_boiler_fuel
UNION ALL SELECT 'load_fuel_receipts', count(*) FROM clean_receipts
UNION ALL SELECT 'load_bulk_fuel_series', count(*) FROM load_bulk_fuel_series
UNION ALL SELECT 'harvest_plants', count(*) FROM harvest_plants
UNION ALL SELECT 'harvest_utilities', count(*) FROM harvest_utilities
UNION ALL SELECT 'harvest_generators', count(*) FROM harvest_generators
UNION ALL SELECT 'infer_units', count(*) FROM infer_units
UNION ALL SELECT 'build_stack_crosswalk', count(*) FROM build_stack_crosswalk
UNION ALL SELECT 'load_retail_sales', count(*) FROM load_retail_sales
UNION ALL SELECT 'load_service_territory', count(*) FROM load_service_territory
UNION ALL SELECT 'build_authority_links', count(*) FROM build_authority_links
UNION ALL SELECT 'load_hourly_demand', count(*) FROM load_hourly_demand
UNION ALL SELECT 'load_hourly_emissions', count(*) FROM load_hourly_emissions
UNION ALL SELECT 'load_steam_plants', count(*) FROM load_steam_plants
UNION ALL SELECT 'repair_fuel_units', count(*) FROM repair_fuel_units
UNION ALL SELECT 'load_small_plants', count(*) FROM load_small_plants
UNION ALL SELECT 'load_financial_statements', count(*) FROM load_financial_statements
UNION ALL SELECT 'build_filer_dimension', count(*) FROM build_filer_dimension
