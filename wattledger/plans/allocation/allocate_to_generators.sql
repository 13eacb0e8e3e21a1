SELECT plant_id, generator_id, report_date, count(*) AS fuels, sum(net_mwh) AS net_mwh, sum(fuel_mmbtu) AS fuel_mmbtu,
    sum(elec_mmbtu) AS elec_mmbtu
FROM allocate_by_generator_fuel
GROUP BY ALL
