SELECT entity_id AS respondent_id, report_year, county_fips, state, population, area_km2
FROM compile_territories
WHERE entity_type = 'respondent'
