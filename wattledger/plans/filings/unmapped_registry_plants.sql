SELECT plant_id, report_year AS last_year, sum(g.capacity_mw) AS capacity_mw,
    coalesce(round(sum(g.capacity_mw), 6) >= 5, false) AS needs_review
FROM load_generators g ANTI JOIN (SELECT mapped_plant_id AS plant_id FROM load_steam_plants) USING (plant_id)
GROUP BY plant_id, report_year
QUALIFY report_year = max(report_year) OVER (PARTITION BY plant_id)
