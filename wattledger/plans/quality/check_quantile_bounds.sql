WITH cases (fuel, percentile, low, high) AS (
    VALUES ('BIT', 5, 18, NULL), ('BIT', 50, 20.5, 26.5), ('BIT', 95, NULL, 29),
        ('SUB', 5, 15, NULL), ('SUB', 50, 16.5, 18), ('SUB', 95, NULL, 20),
        ('LIG', 5, 10, NULL), ('LIG', 50, 12, 14), ('LIG', 95, NULL, 15),
        ('DFO', 5, 5.5, NULL), ('DFO', 50, 5.75, 5.85), ('DFO', 95, NULL, 6),
        ('NG', 5, 0.8, NULL), ('NG', 95, NULL, 1.2)
)
SELECT fuel AS energy_source, percentile, quantile_value,
    (low IS NULL OR round(quantile_value, 6) >= low) AND (high IS NULL OR round(quantile_value, 6) <= high) AS passed
FROM cases LEFT JOIN (SELECT * FROM receipt_quantiles WHERE sample = 'heat') USING (fuel, percentile)
