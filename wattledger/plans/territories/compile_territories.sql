WITH served AS (
    SELECT 'utility' AS entity_type, utility_id AS entity_id, report_year, county_fips FROM fill_territory_years
    UNION
    SELECT 'authority', authority_id, report_year, county_fips
    FROM repair_authority_links JOIN fill_territory_years USING (utility_id, state, report_year)
), territories AS (
    SELECT * FROM served
    UNION
    SELECT 'respondent', respondent_id, r.report_year, county_fips
    FROM classify_respondents r
    JOIN served s ON entity_type = respondent_type AND entity_id = entity_code AND s.report_year = r.report_year
)
SELECT territories.*, state, population, finite(area_km2) AS area_km2
FROM territories JOIN county_shapes USING (county_fips)
