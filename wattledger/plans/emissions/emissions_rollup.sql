WITH levels AS (
    SELECT *, unnest(['stack', 'plant', 'state']) AS group_level,
        unnest([monitor_plant_id || '|' || stack_id, plant_id::VARCHAR, state]) AS group_key
    FROM load_hourly_emissions
)
SELECT group_level, group_key, period, date_trunc(period, utc_time)::DATE AS period_start, count(*) AS readings,
    coalesce(sum(op_time), 0) AS operating_hours, coalesce(sum(gross_load_mw * op_time), 0) AS gross_mwh,
    coalesce(sum(heat_mmbtu), 0) AS heat_mmbtu, coalesce(sum(so2_lbs), 0) AS so2_lbs,
    coalesce(sum(nox_lbs), 0) AS nox_lbs,
    coalesce(sum(co2_tons), 0) AS co2_tons
FROM (SELECT *, unnest(['month', 'year']) AS period FROM levels)
GROUP BY 1, 2, 3, 4
