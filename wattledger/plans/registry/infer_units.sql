WITH RECURSIVE reported AS (
    SELECT DISTINCT plant_id, report_year, boiler_id, generator_id
    FROM clean_links
    WHERE sheet = 'boiler' AND plant_id IS NOT NULL AND boiler_id IS NOT NULL AND generator_id IS NOT NULL
), same_id AS (
    (SELECT plant_id, report_year, generator_id AS id FROM load_generators
        UNION SELECT plant_id, report_year, generator_id FROM annual_output)
    INTERSECT SELECT plant_id, year(report_date)::INT, boiler_id FROM load_boiler_fuel
    EXCEPT SELECT plant_id, report_year, generator_id FROM reported
    EXCEPT SELECT plant_id, report_year, boiler_id FROM reported
), direct AS (
    SELECT *, 'reported' AS link_source FROM reported
    UNION ALL SELECT plant_id, report_year, id, id, 'same_id' FROM same_id
), links AS (
    SELECT plant_id, report_year, boiler_id, generator_id, min(link_source) AS link_source
    FROM (
        SELECT * FROM direct
        UNION ALL
        SELECT plant_id, report_year, boiler_id, sibling.generator_id, 'unit_code'
        FROM direct
        JOIN load_generators USING (plant_id, report_year, generator_id)
        JOIN load_generators sibling USING (plant_id, report_year, unit_code)
    )
    WHERE report_year IN (SELECT report_year FROM annual_output)
    GROUP BY ALL
), pairs AS (
    SELECT DISTINCT plant_id, boiler_id, generator_id FROM links
), reach AS (
    SELECT plant_id, generator_id, generator_id AS reached FROM pairs
    UNION
    SELECT r.plant_id, r.generator_id, b.generator_id
    FROM reach r
    JOIN pairs a ON a.plant_id = r.plant_id AND a.generator_id = r.reached
    JOIN pairs b ON b.plant_id = a.plant_id AND b.boiler_id = a.boiler_id
), numbered AS (
    SELECT plant_id, generator_id, dense_rank() OVER (PARTITION BY plant_id ORDER BY min(reached)) AS unit_id
    FROM reach GROUP BY plant_id, generator_id
), unexplained AS (
    SELECT plant_id, report_year FROM annual_output ANTI JOIN links USING (plant_id, report_year, generator_id)
    WHERE net_mwh > 0
)
SELECT plant_id, report_year, boiler_id, generator_id, link_source, unit_id
FROM links
JOIN numbered USING (plant_id, generator_id)
SEMI JOIN annual_output USING (plant_id, report_year, generator_id)
ANTI JOIN unexplained USING (plant_id, report_year)
