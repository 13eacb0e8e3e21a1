WITH deliveries AS (
    SELECT r.plant_id, r.fuel_type, r.report_date, price_source, fuel_units AS units,
        fuel_units * mmbtu_per_unit AS heat, heat * p.cost_per_mmbtu AS cost,
        fuel_units * sulfur_pct AS sulfur, fuel_units * ash_pct AS ash
    FROM clean_receipts r JOIN fill_fuel_prices p USING (row_id)
    WHERE r.fuel_type IS NOT NULL
)
SELECT plant_id, fuel_type, report_date, count(*) AS deliveries,
    CASE WHEN count(units) = count(*) THEN sum(units) END AS fuel_units,
    CASE WHEN count(heat) = count(*) THEN sum(heat) END AS fuel_mmbtu,
    CASE WHEN count(cost) = count(*) THEN sum(cost) END AS total_cost,
    total_cost / nullif(fuel_mmbtu, 0) AS cost_per_mmbtu,
    CASE WHEN count(sulfur) = count(*) THEN sum(sulfur) / nullif(sum(units), 0) END AS sulfur_pct,
    CASE WHEN count(ash) = count(*) THEN sum(ash) / nullif(sum(units), 0) END AS ash_pct,
    coalesce(bool_or(price_source = 'state'), false) AS has_state_price
FROM deliveries
GROUP BY 1, 2, 3
