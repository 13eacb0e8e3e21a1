WITH weighed AS (
    SELECT * FROM clean_receipts WHERE fuel_units > 0
), samples AS (
    SELECT 'heat' AS sample, energy_source AS fuel, 0 AS sample_year, mmbtu_per_unit AS x, fuel_units AS weight
    FROM weighed
    UNION ALL SELECT 'yearly_heat', energy_source, year(report_date), mmbtu_per_unit, fuel_units FROM weighed
    UNION ALL SELECT 'price', fuel_type, 0, cost_per_mmbtu, fuel_units FROM weighed
    UNION ALL
    SELECT 'monthly_heat', energy_source, 0, round(sum(mmbtu_per_unit * fuel_units) / sum(fuel_units), 9),
        sum(fuel_units)
    FROM weighed WHERE mmbtu_per_unit IS NOT NULL GROUP BY plant_id, energy_source, report_date
), placed AS (
    SELECT *, (sum(weight) OVER (whole ORDER BY x, weight ROWS UNBOUNDED PRECEDING) - weight / 2) / sum(weight)
        OVER whole
        AS place
    FROM samples
    WHERE x IS NOT NULL AND fuel IS NOT NULL
    WINDOW whole AS (PARTITION BY sample, fuel, sample_year)
), neighbours AS (
    SELECT sample, fuel, sample_year, percentile, max([place, x]) FILTER (WHERE place <= percentile / 100) AS below,
        min([place, x]) FILTER (WHERE place > percentile / 100) AS above
    FROM (SELECT *, unnest([1, 5, 50, 95, 99]) AS percentile FROM placed)
    GROUP BY ALL
)
SELECT sample, fuel, percentile, coalesce(
    below[2] + (above[2] - below[2]) * (percentile / 100 - below[1]) / (above[1] - below[1]), below[2], above[2]
) AS quantile_value
FROM neighbours
