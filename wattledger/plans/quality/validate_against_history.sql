WITH listed (dataset, measures, subsets, percentiles) AS (
    VALUES ('costs', ['cost_per_mmbtu', 'cost_per_mwh', 'heat_rate'], ['coal', 'gas'], [5, 50, 95]),
        ('costs', ['capacity_factor'], ['coal'], [5, 60, 95]), ('costs', ['capacity_factor'], ['gas'], [10, 65, 95]),
        ('generators', ['capacity_mw'], ['all'], [55, 70, 95]),
        ('generators', ['capacity_mw'], ['NUC', 'NG'], [5, 50, 95]),
        ('generators', ['capacity_mw'], ['BIT+SUB+LIG'], [25, 50, 95]),
        ('generators', ['capacity_mw'], ['SUB+LIG'], [10, 50, 95]),
        ('filings', ['capacity_mw', 'capex_per_mw', 'fuel_cost_per_mwh', 'capacity_factor'], ['all'], [5, 50, 95]),
        ('filings', ['nonfuel_cost_per_mwh'], ['all'], [5, 30, 95]),
        ('filings', ['mmbtu_per_unit', 'cost_per_mmbtu', 'cost_per_unit'], ['coal', 'oil', 'gas'], [5, 50, 95])
), cases AS (
    SELECT *, unnest(percentiles) AS percentile
    FROM (SELECT *, unnest(subsets) AS subset FROM (SELECT *, unnest(measures) AS measure FROM listed))
)
SELECT dataset, measure, subset, percentile, min(quantile_value) FILTER (sample_year != 0) AS yearly_min,
    max(quantile_value) FILTER (sample_year != 0) AS yearly_max,
    max(quantile_value) FILTER (sample_year = 0) AS test_value,
    CASE percentile WHEN percentiles[1] THEN round(test_value, 6) >= round(yearly_min, 6)
        WHEN percentiles[3] THEN round(test_value, 6) <= round(yearly_max, 6)
        ELSE round(test_value, 6) BETWEEN round(yearly_min, 6) AND round(yearly_max, 6) END AS passed
FROM cases LEFT JOIN dataset_quantiles USING (dataset, measure, subset, percentile)
GROUP BY dataset, measure, subset, percentile, percentiles
