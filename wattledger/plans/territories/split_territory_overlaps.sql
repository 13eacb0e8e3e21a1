WITH coverage AS (
    SELECT report_year, county_fips, area_km2, list(respondent_id ORDER BY respondent_id) AS serving
    FROM respondent_counties
    GROUP BY ALL
), pieces AS (
    SELECT report_year, min(county_fips) AS piece_id, unnest(serving) AS respondent_id, len(serving) AS respondents,
        count(*) AS counties, coalesce(sum(area_km2), 0) AS area_km2
    FROM coverage
    GROUP BY report_year, serving
)
SELECT p.*, demand_mwh * p.area_km2 / nullif(s.area_km2, 0) AS demand_mwh
FROM pieces p JOIN summarize_respondent_demand s USING (respondent_id, report_year)
