WITH totals AS (
    SELECT *, coalesce(capex_land, 0) + coalesce(capex_structures, 0) + coalesce(capex_equipment, 0) AS capex_total
    FROM load_steam_plants
    QUALIFY record_id = min(record_id) OVER (PARTITION BY filer_id, plant_name, report_year)
), changes AS (
    SELECT *, capex_total - lag(capex_total) OVER (PARTITION BY filer_id, plant_name ORDER BY report_year) AS addition
    FROM totals
)
SELECT filer_id, plant_name, report_year, capex_total, addition,
    CASE WHEN count(addition) OVER three_years = 3 THEN avg(addition) OVER three_years END AS addition_rolling,
    addition / nullif(capacity_mw, 0) AS addition_per_mw, addition / nullif(net_mwh, 0) AS addition_per_mwh,
    addition - avg(addition) OVER (PARTITION BY filer_id, plant_name) AS addition_vs_mean
FROM changes
WINDOW three_years AS (PARTITION BY filer_id, plant_name ORDER BY report_year ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
