WITH designs AS (
    SELECT prime_mover, energy_source_1, min(technology) AS usual
    FROM load_generators
    GROUP BY ALL HAVING count(DISTINCT technology) = 1
), candidates AS (
    SELECT plant_id, generator_id, report_year, technology AS reported, usual,
        first_value(coalesce(technology, usual) IGNORE NULLS) OVER (
            PARTITION BY plant_id, generator_id, prime_mover, energy_source_1
            ORDER BY report_year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS filled
    FROM load_generators LEFT JOIN designs USING (prime_mover, energy_source_1)
)
SELECT plant_id, generator_id, report_year, filled AS technology,
    CASE WHEN reported IS NOT NULL THEN 'reported' WHEN usual IS NOT NULL THEN 'design'
        WHEN filled IS NOT NULL THEN 'backfill' END AS fill_rule
FROM candidates
