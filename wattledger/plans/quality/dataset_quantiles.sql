WITH burned AS (
    SELECT 'totals' AS dataset, fuel_type, energy_source, report_date, mmbtu_per_unit, fuel_units FROM load_fuel_totals
    UNION ALL SELECT 'boilers', label, energy_source, report_date, mmbtu_per_unit, fuel_units
    FROM load_boiler_fuel LEFT JOIN code_rules ON rule_set = 'energy_source' AND raw_value = energy_source
), results AS (
    SELECT * FROM generator_marginal_cost JOIN load_generators USING (plant_id, generator_id)
    WHERE report_year = year(report_date) AND (fuel_type = 'coal' OR report_year >= 2015)
), observed AS (
    SELECT 'filings' AS dataset, * FROM filed_observations
    UNION ALL SELECT dataset, 'mmbtu_per_unit', unnest([fuel_type, energy_source]), year(report_date), mmbtu_per_unit,
        fuel_units FROM burned
    UNION ALL SELECT 'utilization', 'capacity_factor', fuel_type, report_year, capacity_factor, capacity_mw
        FROM results WHERE capacity_factor != 0
    UNION ALL SELECT 'costs', unnest(['cost_per_mmbtu', 'cost_per_mwh', 'heat_rate', 'capacity_factor']), fuel_type,
        report_year, unnest([cost_per_mmbtu, cost_per_mwh, heat_rate, capacity_factor]),
        unnest([total_mmbtu, net_mwh, net_mwh, capacity_mw]) FROM results
    UNION ALL SELECT 'generators', 'capacity_mw', unnest([
        'all', energy_source_1, CASE WHEN energy_source_1 IN ('SUB', 'LIG') THEN 'SUB+LIG' END,
        CASE WHEN energy_source_1 IN ('BIT', 'SUB', 'LIG') THEN 'BIT+SUB+LIG' END
    ]), report_year, capacity_mw, 1 FROM load_generators
), samples AS (
    -- Year 0 stands for all years together.
    SELECT dataset, measure, subset, unnest([0, report_year]) AS sample_year, round(x, 9) AS x, weight
    FROM observed WHERE x IS NOT NULL AND weight > 0
), placed AS (
    SELECT *, (sum(weight) OVER (whole ORDER BY x, weight ROWS UNBOUNDED PRECEDING) - weight / 2)
        / sum(weight) OVER whole AS place
    FROM samples
    WINDOW whole AS (PARTITION BY dataset, measure, subset, sample_year)
), neighbours AS (
    SELECT dataset, measure, subset, sample_year, percentile, count(*) AS observations,
        max(place) FILTER (place <= percentile / 100) AS low_place, max(x) FILTER (place <= percentile / 100) AS below,
        min(place) FILTER (place > percentile / 100) AS high_place, min(x) FILTER (place > percentile / 100) AS above
    FROM (SELECT *, unnest([1, 5, 10, 15, 20, 25, 30, 35, 45, 50, 55, 60, 65, 70, 90, 95, 99]) AS percentile FROM placed)
    GROUP BY ALL
)
SELECT dataset, measure, subset, sample_year, percentile, observations,
    coalesce(below + (above - below) * (percentile / 100 - low_place) / (high_place - low_place), below, above)
        AS quantile_value
FROM neighbours
