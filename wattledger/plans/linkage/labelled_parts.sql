SELECT r.record_id, r.filer_id, r.plant_name, r.capacity_mw, canonical_part_id AS part_id
FROM load_steam_plants r
JOIN convert_legacy_archives USING (record_id)
JOIN plant_part_members m ON m.plant_id = r.mapped_plant_id AND m.report_year = r.report_year
    AND m.part_level = label_level AND m.generator_id = clean_id(label_generator)
JOIN canonical_plant_parts USING (part_id)
