WITH measures AS (
    SELECT row_id, unnest(['revenue_k', 'mwh', 'customers']) AS check_name,
        unnest([residential_revenue_k, residential_mwh, residential_customers]) AS homes,
        unnest([commercial_revenue_k, commercial_mwh, commercial_customers]) AS shops,
        unnest([industrial_revenue_k, industrial_mwh, industrial_customers]) AS works,
        unnest([total_revenue_k, total_mwh, total_customers]) AS total
    FROM utility_surveys
    WHERE sheet = 'sales'
)
SELECT check_name, row_id::VARCHAR AS subject,
    coalesce(as_number(homes), 0) + coalesce(as_number(shops), 0) + coalesce(as_number(works), 0) AS parts_sum,
    as_number(total) AS expected
FROM measures
WHERE abs(parts_sum - expected) > 1e-8 + 1e-5 * abs(expected)
UNION ALL
SELECT 'ownership', concat_ws('|', plant_id, generator_id, report_year), sum(fraction_owned), 1
FROM load_ownership
GROUP BY plant_id, generator_id, report_year
HAVING count(fraction_owned) = count(*) AND round(sum(fraction_owned), 6) NOT BETWEEN 0.98 AND 1.02
