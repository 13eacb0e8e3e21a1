WITH territories AS (
    SELECT respondent_id, report_year, count(*) AS counties, coalesce(sum(population), 0)::BIGINT AS population,
        coalesce(sum(area_km2), 0) AS area_km2
    FROM respondent_counties
    GROUP BY ALL
)
SELECT t.*, coalesce(annual, 0) AS demand_mwh, demand_mwh / nullif(population, 0) AS mwh_per_person,
    demand_mwh / nullif(area_km2, 0) AS mwh_per_km2, population / nullif(area_km2, 0) AS people_per_km2
FROM territories t
LEFT JOIN (SELECT respondent_id, report_year, sum(demand_mwh) AS annual FROM load_hourly_demand GROUP BY ALL)
    USING (respondent_id, report_year)
