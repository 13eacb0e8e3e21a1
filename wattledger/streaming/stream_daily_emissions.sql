SELECT monitor_plant_id, local_day AS op_date, count(DISTINCT stack_id) AS stacks, count(*) AS readings,
    sum(op_time) AS operating_hours, sum(heat_mmbtu) AS heat_mmbtu, sum(so2_lbs) AS so2_lbs, sum(nox_lbs) AS nox_lbs,
    sum(co2_tons) AS co2_tons, max(received_at) AS last_received
FROM latest_readings
GROUP BY 1, 2
