WITH behind AS (
    SELECT monitor_plant_id, stack_id, plant_id, report_year, generator_id, capacity_mw
    FROM (SELECT DISTINCT monitor_plant_id, stack_id, plant_id, report_year FROM load_hourly_emissions)
    JOIN load_generators USING (plant_id, report_year)
    LEFT JOIN build_stack_crosswalk USING (monitor_plant_id, stack_id, plant_id, generator_id)
    WHERE capacity_mw IS NOT NULL
    QUALIFY is_ambiguous IS NOT NULL OR count(is_ambiguous)
        OVER (PARTITION BY monitor_plant_id, stack_id, report_year) = 0
), shares AS (
    SELECT monitor_plant_id, stack_id, report_year, owner_id, sum(fraction * capacity_mw / total_mw) AS share
    FROM (SELECT *, sum(capacity_mw) OVER (PARTITION BY monitor_plant_id, stack_id, report_year) AS total_mw
        FROM behind)
    JOIN generator_owners USING (plant_id, generator_id, report_year)
    GROUP BY ALL
)
SELECT owner_id, utc_time, count(*) AS stacks, sum(gross_load_mw * share) AS gross_load_mw,
    sum(co2_tons * share) AS co2_tons
FROM load_hourly_emissions JOIN shares USING (monitor_plant_id, stack_id, report_year)
GROUP BY ALL
