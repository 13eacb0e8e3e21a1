WITH pieces AS (
    SELECT utility_id, report_year, as_code(state) AS state, regexp_replace(folded(piece), '^st ', 'st. ') AS place
    FROM (SELECT *, unnest(string_split(counties, ',')) AS piece FROM utility_surveys)
    WHERE sheet = 'territory' AND utility_id IS NOT NULL
), fixed AS (
    SELECT utility_id, report_year, state, CASE WHEN raw_value IS NULL THEN place ELSE clean_value END AS place
    FROM pieces LEFT JOIN code_rules ON rule_set = 'county_name' AND raw_value = state || '|' || place
), gazetteer AS (
    SELECT state, folded(county_name) AS place, county_fips, county_name
    FROM county_shapes
    QUALIFY county_fips = min(county_fips) OVER (PARTITION BY state, place)
)
SELECT DISTINCT utility_id, report_year, county_fips, state, county_name FROM fixed JOIN gazetteer USING (state, place)
