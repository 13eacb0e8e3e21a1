SELECT plant_id, count(*) AS months,
    CASE WHEN min(power) != max(power) AND min(heat) != max(heat) THEN corr(power, heat) END AS correlation
FROM (SELECT plant_id, report_date, sum(net_mwh) AS power FROM load_generator_output GROUP BY ALL)
JOIN (SELECT plant_id, report_date, sum(fuel_mmbtu) AS heat FROM load_boiler_fuel GROUP BY ALL)
    USING (plant_id, report_date)
WHERE power IS NOT NULL AND heat IS NOT NULL
GROUP BY plant_id
