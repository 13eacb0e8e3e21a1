WITH parts AS (
    SELECT part_id, plant_id, report_year, operating_status, part_level, count(*) AS generators,
        list(generator_id ORDER BY generator_id) AS members,
        CASE WHEN count(DISTINCT fuel_type) = 1 AND count(fuel_type) = count(*) THEN min(fuel_type) END AS fuel_type,
        CASE WHEN count(DISTINCT prime_mover) = 1 AND count(prime_mover) = count(*) THEN min(prime_mover) END
            AS prime_mover,
        min(status) FILTER (WHERE status IN ('existing', 'proposed', 'retired')) AS status,
        year(min(operating_date))::INT AS construction_year, year(max(operating_date))::INT AS installation_year
    FROM plant_part_members JOIN load_generators USING (plant_id, generator_id, report_year)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT part_id, plant_id, report_year, operating_status, part_level, generators,
    first(part_id) OVER (PARTITION BY plant_id, report_year, members ORDER BY list_position(
        ['plant', 'unit', 'prime_mover', 'technology', 'primary_fuel', 'account', 'operating_year', 'generator'],
        part_level)) AS canonical_part_id,
    canonical_part_id = part_id AS is_canonical, fuel_type, prime_mover, status, construction_year, installation_year
FROM parts
