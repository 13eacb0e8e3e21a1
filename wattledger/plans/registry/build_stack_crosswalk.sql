WITH crosswalk AS (
    SELECT monitor_plant_id, stack_id, plant_id, generator_id,
        count(DISTINCT plant_id) OVER (PARTITION BY monitor_plant_id, stack_id) > 1 AS is_ambiguous
    FROM clean_links
    WHERE sheet = 'crosswalk' AND monitor_plant_id IS NOT NULL AND stack_id IS NOT NULL
)
SELECT DISTINCT * FROM crosswalk SEMI JOIN generator_reports USING (plant_id, generator_id)
