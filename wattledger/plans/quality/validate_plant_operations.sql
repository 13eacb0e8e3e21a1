WITH cases (datasets, subset, percentiles, bounds) AS (
    VALUES (['totals', 'boilers'], 'coal', [NULL, 50, NULL], [NULL, 10, 30, NULL]::DOUBLE[]),
        (['totals', 'boilers'], 'oil', [5, NULL, 95], [5, NULL, NULL, 6.6]),
        (['totals', 'boilers'], 'DFO', [5, 50, 95], [5.5, 5.75, 5.85, 6]),
        (['totals'], 'gas', [20, 50, 90], [0.95, 0.975, 1.075, 1.1]),
        (['boilers'], 'gas', [1, 50, 99], [0.95, 1.018, 1.036, 1.15]),
        (['boilers'], 'BIT', [5, 50, 95], [17, 20.5, 26.5, 30]), (['boilers'], 'SUB', [5, 50, 95], [15, 16.5, 18, 20.5]),
        (['boilers'], 'LIG', [5, 50, 95], [10, 12, 14, 15]),
        (['utilization'], 'coal', [10, 60, 95], [0.04, 0.5, 0.9, 0.95]),
        (['utilization'], 'gas', [15, 65, 95], [0.01, 0.4, 0.7, 0.95]),
        (['generators'], 'BIT', [45, NULL, 90], [30, NULL, NULL, 700]),
        (['generators'], 'SUB+LIG', [35, NULL, 90], [30, NULL, NULL, 800]),
        (['generators'], 'NG', [55, NULL, 90], [30, NULL, NULL, 250])
), limits AS (
    SELECT dataset, subset, unnest(percentiles) AS percentile, unnest([bounds[1], bounds[2], NULL]) AS low,
        unnest([NULL, bounds[3], bounds[4]]) AS high
    FROM (SELECT *, unnest(datasets) AS dataset FROM cases)
)
SELECT dataset, subset, percentile, coalesce(observations, 0) AS observations, quantile_value,
    round(quantile_value, 6) BETWEEN coalesce(low, -1e300) AND coalesce(high, 1e300) AS passed
FROM limits LEFT JOIN (SELECT * FROM dataset_quantiles WHERE sample_year = 0) USING (dataset, subset, percentile)
WHERE percentile IS NOT NULL
