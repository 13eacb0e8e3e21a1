SELECT report_year, coalesce(fuel_type, 'unknown') AS fuel_type, count(*) AS generators,
    coalesce(sum(g.capacity_mw), 0) AS capacity_mw, coalesce(sum(o.net_mwh), 0) AS net_mwh,
    count(unit_id) / count(*) AS covered_count_share,
    coalesce(sum(g.capacity_mw) FILTER (WHERE unit_id > 0), 0) / sum(g.capacity_mw) AS covered_capacity_share,
    coalesce(sum(o.net_mwh) FILTER (WHERE unit_id > 0), 0) / nullif(sum(o.net_mwh), 0) AS covered_output_share,
    coalesce(sum(g.capacity_mw) FILTER (WHERE o.net_mwh <= 0), 0) / sum(g.capacity_mw) AS idle_capacity_share
FROM load_generators g
LEFT JOIN annual_output o USING (plant_id, generator_id, report_year)
LEFT JOIN generator_units USING (plant_id, generator_id, report_year)
WHERE status = 'existing'
GROUP BY 1, 2
