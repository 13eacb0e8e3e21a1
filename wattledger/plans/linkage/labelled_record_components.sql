SELECT record_id, l.part_id, component.part_id AS component_id
FROM labelled_parts l
JOIN plant_part_members m ON m.part_id = l.part_id
JOIN plant_part_members component USING (plant_id, generator_id, report_year)
WHERE component.part_level = 'generator'
