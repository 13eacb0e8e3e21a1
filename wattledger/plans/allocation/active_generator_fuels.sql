WITH months AS (
    SELECT *, make_date(report_year, unnest(range(1, 13))::INT, 1) AS report_date
    FROM load_generators
    WHERE prime_mover IS NOT NULL AND report_year IN (SELECT year(report_date) FROM load_fuel_totals)
), judged AS (
    SELECT *, coalesce(status = 'existing' OR status = 'retired' AND report_date <= retirement_date
        OR net_mwh IS NOT NULL, false) AS is_active
    FROM months LEFT JOIN spread_annual_output USING (plant_id, generator_id, report_date)
), active AS (
    SELECT *, flatten(list_transform([energy_source_1, energy_source_2, energy_source_3],
        lambda x: CASE WHEN x = 'MSW' THEN ['MSB', 'MSN'] ELSE [x] END)) AS fuels
    FROM judged
    LEFT JOIN (SELECT DISTINCT plant_id, report_date, true AS generates FROM load_fuel_totals WHERE net_mwh != 0)
        USING (plant_id, report_date)
    QUALIFY is_active OR generates AND NOT bool_or(is_active) OVER (PARTITION BY plant_id, report_date)
)
SELECT plant_id, generator_id, report_date, energy_source,
    row_number() OVER (PARTITION BY plant_id, generator_id, report_date ORDER BY min(place))::INT AS slot,
    prime_mover, capacity_mw, net_mwh AS reported_mwh
FROM (SELECT *, unnest(fuels) AS energy_source, generate_subscripts(fuels, 1) AS place FROM active)
WHERE energy_source IS NOT NULL
GROUP BY plant_id, generator_id, report_date, energy_source, prime_mover, capacity_mw, net_mwh
