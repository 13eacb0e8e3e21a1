SELECT plant_id, generator_id, year(report_date)::INT AS report_year, sum(net_mwh) AS net_mwh
FROM load_generator_output
GROUP BY ALL
