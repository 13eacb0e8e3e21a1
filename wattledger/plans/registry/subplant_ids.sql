WITH RECURSIVE links AS (
    SELECT DISTINCT plant_id, stack_id, generator_id
    FROM build_stack_crosswalk
    SEMI JOIN (SELECT monitor_plant_id, clean_id(stack_id) AS stack_id FROM stack_hours)
        USING (monitor_plant_id, stack_id)
), reach AS (
    SELECT plant_id, generator_id, generator_id AS reached FROM links
    UNION
    SELECT r.plant_id, r.generator_id, b.generator_id
    FROM reach r
    JOIN links a ON a.plant_id = r.plant_id AND a.generator_id = r.reached
    JOIN links b ON b.plant_id = a.plant_id AND b.stack_id = a.stack_id
)
SELECT plant_id, stack_id, generator_id, dense_rank() OVER (PARTITION BY plant_id ORDER BY smallest) - 1 AS subplant_id
FROM links
JOIN (SELECT plant_id, generator_id, min(reached) AS smallest FROM reach GROUP BY ALL) USING (plant_id, generator_id)
