WITH tails (measure, subset, lowest, low, high) AS (
    VALUES ('mmbtu_per_unit', 'coal', 5, 15, 26), ('mmbtu_per_unit', 'oil', 5, 5.5, 6.8),
        ('mmbtu_per_unit', 'gas', 5, 0.98, 1.08), ('cost_per_mmbtu', 'coal', 5, 0.75, 4.2),
        ('cost_per_mmbtu', 'oil', 5, 5, 25), ('cost_per_mmbtu', 'gas', 5, 1.8, 12),
        ('cost_per_unit', 'coal', 10, 7, 100), ('cost_per_unit', 'oil', 5, 25, 140), ('cost_per_unit', 'gas', 5, 2, 12),
        ('nonfuel_cost_per_mwh', 'all', 5, 1.2, 25), ('capacity_factor', 'all', 50, 0.5, 0.9)
), limits (measure, subset, percentile, low, high) AS (
    SELECT measure, subset, lowest, low, NULL FROM tails
    UNION ALL SELECT measure, subset, 95, NULL, high FROM tails
    UNION ALL VALUES ('capacity_mw', 'all', 95, NULL, 2000), ('capacity_mw', 'steam', 95, NULL, 2500),
        ('capex_per_mw', 'all', 50, 200000, 600000), ('capex_per_mw', 'all', 95, NULL, 2200000),
        ('fuel_cost_per_mwh', 'all', 50, 10, 25), ('fuel_cost_per_mwh', 'all', 95, NULL, 80),
        ('nonfuel_cost_per_mwh', 'all', 30, 2.5, 5), ('capacity_factor', 'all', 70, 0.6, 0.8)
)
SELECT measure, subset, percentile, coalesce(observations, 0) AS observations, quantile_value,
    round(quantile_value, 6) BETWEEN coalesce(low, -1e300) AND coalesce(high, 1e300) AS passed
FROM limits
LEFT JOIN (SELECT * FROM dataset_quantiles WHERE dataset = 'filings' AND sample_year = 0)
    USING (measure, subset, percentile)
