WITH members AS (
    SELECT generator_id, plant_id, report_year,
        CASE WHEN status = 'existing' OR year(retirement_date) = report_year THEN 'operating'
            ELSE coalesce(status, 'unknown') END AS operating_status,
        unnest(['plant', 'unit', 'prime_mover', 'technology', 'primary_fuel', 'account', 'operating_year', 'generator'])
            AS part_level,
        unnest(['all', unit_id::VARCHAR, prime_mover, technology, energy_source_1, account,
            year(operating_date)::VARCHAR, generator_id]) AS part_key
    FROM load_generators JOIN assign_unit_ids USING (plant_id, generator_id, report_year)
)
SELECT concat_ws('|', plant_id, report_year, operating_status, part_level, part_key) AS part_id, *
FROM members
WHERE part_key IS NOT NULL
