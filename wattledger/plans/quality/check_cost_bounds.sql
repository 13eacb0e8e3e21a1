WITH limits (measure, fuel_type, bounds) AS (
    VALUES ('heat_rate', 'coal', [9, 10, 11, 12.5]), ('heat_rate', 'gas', [6.5, 7, 7.5, 13]),
        ('cost_per_mwh', 'coal', [10, 18, 27, 50]), ('cost_per_mwh', 'gas', [10, 20, 30, 55]),
        ('cost_per_mmbtu', 'coal', [1.2, 1.5, 3, 4.5]), ('cost_per_mmbtu', 'gas', [1.65, 2, 4, 6.7])
), samples AS (
    SELECT fuel_type, unnest(['heat_rate', 'cost_per_mwh', 'cost_per_mmbtu']) AS measure,
        unnest([heat_rate, cost_per_mwh, cost_per_mmbtu]) AS x, unnest([net_mwh, net_mwh, total_mmbtu]) AS weight
    FROM generator_marginal_cost JOIN load_generators USING (plant_id, generator_id)
    WHERE report_year = year(report_date)
), placed AS (
    SELECT *, (sum(weight) OVER (whole ORDER BY x, weight ROWS UNBOUNDED PRECEDING) - weight / 2)
        / sum(weight) OVER whole AS place
    FROM samples
    WHERE x IS NOT NULL AND weight > 0
    WINDOW whole AS (PARTITION BY measure, fuel_type)
), neighbours AS (
    SELECT measure, fuel_type, percentile, bounds, max([place, x]) FILTER (WHERE place <= percentile / 100) AS below,
        min([place, x]) FILTER (WHERE place > percentile / 100) AS above
    FROM (SELECT *, unnest([5, 50, 95]) AS percentile FROM limits) LEFT JOIN placed USING (measure, fuel_type)
    GROUP BY ALL
)
SELECT measure, fuel_type, percentile, coalesce(
        below[2] + (above[2] - below[2]) * (percentile / 100 - below[1]) / (above[1] - below[1]), below[2], above[2]
    ) AS quantile_value,
    CASE percentile WHEN 5 THEN round(quantile_value, 6) >= bounds[1] WHEN 95 THEN round(quantile_value, 6) <= bounds[4]
        ELSE round(quantile_value, 6) BETWEEN bounds[2] AND bounds[3] END AS passed
FROM neighbours
