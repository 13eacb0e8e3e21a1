WITH fuels AS (
    SELECT filer_id, report_year, plant_name, fuel_kind, sum(coalesce(fuel_quantity * mmbtu_per_unit, 0)) AS heat,
        sum(coalesce(fuel_quantity * cost_per_unit, 0)) AS cost
    FROM (SELECT DISTINCT * EXCLUDE (record_id, fuel_unit, cost_per_mmbtu) FROM repair_fuel_units)
    GROUP BY ALL
), shares AS (
    SELECT *, heat / nullif(sum(heat) OVER plant, 0) AS of_heat, cost / nullif(sum(cost) OVER plant, 0) AS of_cost
    FROM fuels
    WINDOW plant AS (PARTITION BY filer_id, report_year, plant_name)
)
SELECT filer_id, report_year, plant_name, sum(heat) AS fuel_mmbtu, sum(cost) AS fuel_cost,
    sum(of_heat * (fuel_kind = 'coal')::INT) AS coal_share, sum(of_heat * (fuel_kind = 'gas')::INT) AS gas_share,
    sum(of_heat * (fuel_kind = 'oil')::INT) AS oil_share, sum(of_heat * (fuel_kind = 'nuclear')::INT) AS nuclear_share,
    sum(of_heat * (fuel_kind = 'waste')::INT) AS waste_share,
    min(fuel_kind) FILTER (WHERE of_heat > 0.5) AS primary_by_heat,
    min(fuel_kind) FILTER (WHERE of_cost > 0.5) AS primary_by_cost
FROM shares
GROUP BY 1, 2, 3
