SELECT fuel AS energy_source, percentile, min(quantile_value) FILTER (WHERE sample = 'yearly_heat') AS yearly_min,
    max(quantile_value) FILTER (WHERE sample = 'yearly_heat') AS yearly_max,
    max(quantile_value) FILTER (WHERE sample = 'monthly_heat') AS test_value,
    CASE percentile WHEN 5 THEN round(test_value, 6) >= round(yearly_min, 6)
        WHEN 95 THEN round(test_value, 6) <= round(yearly_max, 6)
        ELSE round(test_value, 6) BETWEEN round(yearly_min, 6) AND round(yearly_max, 6) END AS passed
FROM receipt_quantiles
WHERE sample != 'price' AND percentile IN (5, 50, 95)
GROUP BY 1, 2
