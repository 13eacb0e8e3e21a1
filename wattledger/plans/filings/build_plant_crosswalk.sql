WITH names AS (
    SELECT filer_id, plant_name, CASE WHEN count(DISTINCT mapped_plant_id) = 1
        THEN min(mapped_plant_id) END AS plant_id,
        CASE count(DISTINCT mapped_plant_id) WHEN 0 THEN 'unmapped' WHEN 1 THEN 'mapped'
            ELSE 'ambiguous' END AS map_status,
        max(report_year) AS last_year, first(capacity_mw ORDER BY report_year DESC, capacity_mw DESC NULLS LAST)
            AS capacity_mw
    FROM load_steam_plants
    GROUP BY 1, 2
)
SELECT *, coalesce(plant_id IS NULL AND capacity_mw >= 5, false) AS needs_review,
    CASE WHEN needs_review THEN row_number() OVER (
        PARTITION BY needs_review ORDER BY capacity_mw DESC, filer_id, plant_name) END AS review_rank
FROM names
