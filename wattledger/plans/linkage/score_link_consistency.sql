SELECT filer_id, plant_name, count(*) AS linked_records, count(DISTINCT (plant_id, part_level, part_key)) AS parts,
    count(DISTINCT capacity_mw) AS capacities, parts = 1 AS is_consistent,
    NOT (parts > 1 AND capacities = 1) AS is_excused
FROM labelled_parts
JOIN (SELECT DISTINCT part_id, plant_id, part_level, part_key FROM plant_part_members) USING (part_id)
GROUP BY 1, 2
