WITH mentioned AS (
    SELECT plant_id, generator_id FROM generator_reports
    UNION SELECT plant_id, generator_id FROM clean_links
    UNION SELECT plant_id, clean_id(generator_id) FROM monthly_sheets
), voted AS (
    SELECT plant_id, generator_id, count(*) AS years,
        CASE WHEN 10 * list_max(map_values(histogram(operating_date))) > 7 * count(operating_date)
            THEN mode(operating_date) END AS operating_date,
        CASE WHEN 10 * list_max(map_values(histogram(duct_burners))) > 7 * count(duct_burners)
            THEN mode(duct_burners) END AS duct_burners,
        CASE WHEN count(DISTINCT technology) = 1 THEN min(technology) END AS technology
    FROM load_generators
    GROUP BY plant_id, generator_id
)
SELECT plant_id, generator_id, operating_date, duct_burners, technology, coalesce(years, 0) AS years_reported
FROM mentioned LEFT JOIN voted USING (plant_id, generator_id)
WHERE plant_id IS NOT NULL AND generator_id IS NOT NULL
