WITH ranges AS (
    SELECT fuel AS fuel_type, round(max(quantile_value) FILTER (WHERE percentile = 1), 6) AS low,
        round(max(quantile_value) FILTER (WHERE percentile = 99), 6) AS high
    FROM receipt_quantiles
    WHERE sample = 'price'
    GROUP BY 1
), bins AS (
    SELECT *, low + (high - low) * (bin_no - 1) / 50 AS bin_low, low + (high - low) * bin_no / 50 AS bin_high
    FROM (SELECT *, unnest(range(1, 51))::INT AS bin_no FROM ranges WHERE low < high)
)
SELECT b.fuel_type, bin_no, bin_low, bin_high, count(row_id) AS deliveries, coalesce(sum(fuel_units), 0) AS weight
FROM bins b
LEFT JOIN clean_receipts r ON r.fuel_type = b.fuel_type AND fuel_units > 0 AND cost_per_mmbtu BETWEEN low AND high
    AND cost_per_mmbtu >= bin_low - 1e-9 AND (cost_per_mmbtu < bin_high - 1e-9 OR bin_no = 50)
GROUP BY ALL
