WITH receipts AS (
    SELECT *, year(report_date)::INT AS report_year
    FROM clean_receipts
    WHERE supplier_name IS NOT NULL AND energy_source IS NOT NULL
), counted AS (
    SELECT *, count(contract_end) OVER (
        PARTITION BY plant_id, supplier_name, energy_source, report_year, contract_end) AS end_votes
    FROM receipts
), marked AS (
    SELECT *, CASE WHEN end_votes = max(end_votes) OVER (
        PARTITION BY plant_id, supplier_name, energy_source, report_year) THEN contract_end END AS leading_end
    FROM counted
), terms AS (
    SELECT plant_id, supplier_name, energy_source, report_year, count(*) AS deliveries, max(fuel_units) AS fuel_units,
        min(contract_type) AS any_type, count(DISTINCT contract_type) > 1 AS is_mixed,
        min(leading_end) AS any_end, count(DISTINCT leading_end) > 1 AS is_tied,
        median(cost_per_mmbtu) AS price, coalesce(max(cost_per_mmbtu) > 10 * median(cost_per_mmbtu), false) AS is_wild
    FROM marked
    GROUP BY plant_id, supplier_name, energy_source, report_year
)
SELECT plant_id, supplier_name, energy_source, report_year, deliveries, fuel_units,
    CASE WHEN NOT is_mixed THEN any_type END AS contract_type, CASE WHEN NOT is_tied THEN any_end END AS contract_end,
    CASE WHEN NOT is_wild THEN price END AS cost_per_mmbtu,
    nullif(concat_ws('|', CASE WHEN is_tied THEN 'contract_end=tied' END,
        CASE WHEN is_mixed THEN 'contract_type=not_unique' END,
        CASE WHEN is_wild THEN 'cost_per_mmbtu=outlier' END), '') AS errors
FROM terms
