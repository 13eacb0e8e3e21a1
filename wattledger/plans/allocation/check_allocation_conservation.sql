WITH sides AS (
    SELECT plant_id, report_date, net_mwh, fuel_mmbtu, elec_mmbtu, true AS is_reported FROM load_fuel_totals
    UNION ALL SELECT plant_id, report_date, net_mwh, fuel_mmbtu, elec_mmbtu, false FROM allocate_to_generators
), cells AS (
    SELECT *, unnest(['net_mwh', 'fuel_mmbtu', 'elec_mmbtu']) AS measure,
        unnest([net_mwh, fuel_mmbtu, elec_mmbtu]) AS amount
    FROM sides
)
SELECT plant_id, year(report_date)::INT AS report_year, measure,
    coalesce(sum(amount) FILTER (WHERE is_reported), 0) AS reported,
    coalesce(sum(amount) FILTER (WHERE NOT is_reported), 0) AS allocated, allocated / nullif(reported, 0) AS ratio,
    coalesce(ratio < 0.95 OR ratio > 1.05, false) AS is_off, coalesce(ratio < -5 OR ratio > 10, false) AS is_extreme
FROM cells
GROUP BY 1, 2, 3
