WITH monthly AS (
    SELECT plant_id, fuel_type, report_date,
        sum(cost_per_mmbtu * fuel_units * mmbtu_per_unit) / nullif(sum(fuel_units * mmbtu_per_unit), 0) AS price
    FROM clean_receipts
    WHERE cost_per_mmbtu IS NOT NULL
    GROUP BY ALL
)
SELECT plant_id, m.fuel_type, m.report_date, price AS cost_per_mmbtu, max(s.cost_per_mmbtu) AS state_price,
    price / nullif(state_price, 0) AS ratio
FROM monthly m
JOIN harvest_plants USING (plant_id)
JOIN load_bulk_fuel_series s
    ON area = state AND s.fuel_type = m.fuel_type AND s.report_date = date_trunc('year', m.report_date)
WHERE frequency = 'annual' AND sector = 'all_electric_power' AND price IS NOT NULL AND s.cost_per_mmbtu IS NOT NULL
GROUP BY 1, 2, 3, 4
