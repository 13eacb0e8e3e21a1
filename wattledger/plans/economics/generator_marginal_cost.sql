WITH generators AS (
    SELECT plant_id, generator_id, report_year, fuel_type,
        count(DISTINCT fuel_type) OVER (PARTITION BY plant_id, report_year) AS fuel_types
    FROM load_generators
), overall AS (
    SELECT plant_id, report_date, sum(total_cost) / nullif(sum(fuel_mmbtu), 0) AS overall_price
    FROM monthly_fuel_costs
    GROUP BY 1, 2 HAVING count(total_cost) = count(*) AND count(fuel_mmbtu) = count(*)
), priced AS (
    SELECT plant_id, generator_id, report_date, unit_id, c.net_mwh, capacity_factor, heat_rate AS rate,
        CASE WHEN h.plant_id IS NULL THEN NULL WHEN fuel_types = 1 THEN overall_price
            WHEN fuel_types > 1 THEN cost_per_mmbtu END AS price
    FROM (SELECT *, year(report_date) AS report_year FROM capacity_factors) c
    LEFT JOIN generator_units USING (plant_id, generator_id, report_year)
    LEFT JOIN unit_heat_rates h USING (plant_id, unit_id, report_date)
    LEFT JOIN generators USING (plant_id, generator_id, report_year)
    LEFT JOIN monthly_fuel_costs USING (plant_id, fuel_type, report_date)
    LEFT JOIN overall USING (plant_id, report_date)
)
SELECT plant_id, generator_id, report_date, unit_id, net_mwh, capacity_factor,
    CASE WHEN rate >= 5.5 THEN rate END AS heat_rate, price AS cost_per_mmbtu,
    CASE WHEN price * rate >= 0 THEN price * rate END AS cost_per_mwh, net_mwh * rate AS total_mmbtu,
    net_mwh * rate * price AS total_fuel_cost
FROM priced
