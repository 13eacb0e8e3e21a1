WITH linked AS (
    SELECT g.plant_id, g.generator_id, g.report_year, prime_mover, fuel_type, min(unit_id) AS unit_id,
        min(CASE WHEN u.report_year = g.report_year THEN 1 WHEN u.report_year > g.report_year THEN 2
            WHEN u.report_year < g.report_year THEN 3 END) AS nearness
    FROM load_generators g LEFT JOIN generator_units u USING (plant_id, generator_id)
    GROUP BY ALL
), grouped AS (
    SELECT *, CASE
        WHEN nearness IS NOT NULL THEN NULL
        WHEN prime_mover IN ('CT', 'CA') THEN 1
        WHEN prime_mover IN ('CC', 'CS', 'GT', 'IC') THEN 2
        WHEN prime_mover = 'ST' AND fuel_type = 'nuclear' THEN 3
        WHEN prime_mover = 'ST' AND count(DISTINCT fuel_type) OVER (PARTITION BY plant_id, generator_id) = 1
            THEN CASE fuel_type WHEN 'coal' THEN 4 WHEN 'oil' THEN 5 WHEN 'gas' THEN 6 WHEN 'waste' THEN 7 END
        END AS kind
    FROM linked
)
SELECT plant_id, generator_id, report_year,
    CASE WHEN kind IS NULL THEN unit_id ELSE coalesce(highest, 0) + dense_rank() OVER (
        PARTITION BY plant_id ORDER BY kind NULLS LAST, CASE WHEN kind IN (2, 3) THEN generator_id END) END AS unit_id,
    CASE WHEN kind > 3 THEN 'steam_fuel' ELSE coalesce(
        ['linked', 'backfill', 'forward_fill'][nearness], ['combined_cycle', 'single', 'nuclear'][kind]) END AS method
FROM grouped
LEFT JOIN (SELECT plant_id, max(unit_id) AS highest FROM infer_units GROUP BY 1) USING (plant_id)
