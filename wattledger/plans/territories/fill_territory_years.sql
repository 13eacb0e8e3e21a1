WITH wanted AS (
    SELECT utility_id, state, report_year FROM repair_authority_links
    UNION SELECT utility_id, state, report_year FROM load_service_territory
)
SELECT utility_id, w.report_year, county_fips, state, t.report_year AS source_year
FROM wanted w JOIN load_service_territory t USING (utility_id, state)
QUALIFY rank() OVER (
    PARTITION BY utility_id, state, w.report_year ORDER BY abs(t.report_year - w.report_year), t.report_year) = 1
