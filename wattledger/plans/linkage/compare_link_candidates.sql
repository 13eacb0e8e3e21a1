WITH parts AS (
    SELECT c.part_id, plant_id, c.report_year, fuel_type, construction_year, net_mwh, capacity_mw, fuel_mmbtu,
        fuel_cost,
        concat_ws(' ', plant_name, CASE WHEN c.part_level != 'plant' THEN part_key END) AS part_name
    FROM canonical_plant_parts c
    JOIN (SELECT DISTINCT part_id, part_key FROM plant_part_members) USING (part_id)
    JOIN (SELECT DISTINCT ON (part_id) * FROM plant_parts_list WHERE ownership_type = 'total') USING (part_id, plant_id)
    LEFT JOIN harvest_plants USING (plant_id)
    WHERE is_canonical AND operating_status = 'operating'
), gaps AS (
    SELECT record_id, part_id, plant_name, part_name, abs(r.net_mwh - p.net_mwh) AS power,
        abs(r.capacity_mw - p.capacity_mw) AS capacity, abs(year_built - construction_year) AS age,
        abs(f.fuel_mmbtu - p.fuel_mmbtu) AS heat, abs(f.fuel_cost - p.fuel_cost) AS cost,
        primary_by_heat = fuel_type AS same_fuel
    FROM load_steam_plants r
    JOIN build_plant_crosswalk USING (filer_id, plant_name)
    LEFT JOIN steam_fuel_shares f USING (filer_id, report_year, plant_name)
    JOIN parts p USING (plant_id, report_year)
)
SELECT record_id, part_id, jaro_winkler_similarity(plant_name, folded(part_name)) AS name_score,
    CASE WHEN power IS NULL THEN 0 ELSE greatest(pow(2, -power / 1000), 1e-12) END AS output_score,
    CASE WHEN capacity IS NULL THEN 0 ELSE greatest(pow(2, -capacity / 10), 1e-12) END AS capacity_score,
    CASE WHEN age IS NULL THEN 0 ELSE greatest(pow(2, -age), 1e-12) END AS year_score,
    CASE WHEN heat IS NULL THEN 0.5 ELSE greatest(pow(2, -greatest(heat - 1, 0) / 100), 1e-12) END AS heat_score,
    CASE WHEN cost IS NULL THEN 0.5 ELSE greatest(pow(2, -greatest(cost - 2500, 0) / 10000), 1e-12) END AS cost_score,
    coalesce(same_fuel, false)::DOUBLE AS fuel_score
FROM gaps
