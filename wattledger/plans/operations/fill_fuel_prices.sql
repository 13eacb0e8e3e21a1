WITH published AS (
    SELECT area AS state, fuel_type, report_date, max(cost_per_mmbtu) AS state_price
    FROM load_bulk_fuel_series
    WHERE frequency = 'monthly' AND sector = 'all_electric_power'
    GROUP BY ALL
), known AS (
    SELECT row_id, plant_id, report_date, energy_source, fuel_type, cost_per_mmbtu AS own_price, state_price
    FROM clean_receipts LEFT JOIN harvest_plants USING (plant_id)
    LEFT JOIN published USING (state, fuel_type, report_date)
), months AS (
    SELECT plant_id, energy_source, report_date, avg(coalesce(own_price, state_price)) AS month_price,
        row_number() OVER (PARTITION BY plant_id, energy_source ORDER BY report_date) AS place
    FROM known
    GROUP BY 1, 2, 3
), neighbours AS (
    SELECT m.*, o.month_price AS price, 12 - abs(2 * (o.place - m.place) + 1) AS weight
    FROM months m JOIN months o USING (plant_id, energy_source)
    WHERE o.place - m.place BETWEEN -6 AND 5 AND o.month_price IS NOT NULL
), rolled AS (
    SELECT plant_id, energy_source, report_date, month_price,
        CASE WHEN count(*) >= 6 THEN sum(price * weight) / sum(weight) END AS rolling_price
    FROM neighbours
    GROUP BY 1, 2, 3, 4
)
SELECT row_id, plant_id, report_date, energy_source, fuel_type,
    coalesce(own_price, state_price, month_price, rolling_price) AS cost_per_mmbtu,
    CASE WHEN own_price IS NOT NULL THEN 'reported' WHEN state_price IS NOT NULL THEN 'state'
        WHEN month_price IS NOT NULL THEN 'month' WHEN rolling_price IS NOT NULL THEN 'rolling' END AS price_source
FROM known LEFT JOIN rolled USING (plant_id, energy_source, report_date)
