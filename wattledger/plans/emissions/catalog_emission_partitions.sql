SELECT plant_id, report_year, state, count(*) AS readings, count(DISTINCT (monitor_plant_id, stack_id)) AS stacks,
    min(utc_time) AS first_time, max(utc_time) AS last_time
FROM load_hourly_emissions
GROUP BY ALL
