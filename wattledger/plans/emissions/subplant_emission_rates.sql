WITH monitored AS (
    SELECT plant_id, coalesce(subplant_id, -1) AS subplant_id,
        date_trunc('month', utc_time + to_hours(utc_offset))::DATE AS report_date, count(*) AS readings,
        count(DISTINCT utc_time) AS hours, sum(gross_load_mw * op_time) AS gross_mwh, sum(heat_mmbtu) AS heat_mmbtu,
        sum(so2_lbs) AS so2_lbs, sum(nox_lbs) AS nox_lbs, sum(co2_tons) AS co2_tons
    FROM load_hourly_emissions
    JOIN assign_plant_timezones USING (plant_id)
    LEFT JOIN (SELECT DISTINCT plant_id, stack_id, subplant_id FROM subplant_ids) USING (plant_id, stack_id)
    GROUP BY 1, 2, 3
), produced AS (
    SELECT plant_id, subplant_id, report_date, sum(net_mwh) AS net_mwh, sum(fuel_mmbtu) AS fuel_mmbtu
    FROM allocate_to_generators
    JOIN (SELECT DISTINCT plant_id, generator_id, subplant_id FROM subplant_ids) USING (plant_id, generator_id)
    GROUP BY 1, 2, 3
)
SELECT plant_id, subplant_id, report_date, readings, hours / (24 * day(last_day(report_date))) AS hour_coverage,
    gross_mwh, heat_mmbtu, so2_lbs, nox_lbs, co2_tons, net_mwh, fuel_mmbtu,
    CASE WHEN gross_mwh > 0.001 THEN co2_tons / gross_mwh END AS co2_per_gross_mwh,
    CASE WHEN net_mwh > 0.001 THEN co2_tons / net_mwh END AS co2_per_net_mwh
FROM monitored LEFT JOIN produced USING (plant_id, subplant_id, report_date)
