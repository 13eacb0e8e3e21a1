WITH takers AS (
    SELECT plant_id, report_date, energy_source, prime_mover AS taker,
        coalesce(coalesce(capacity_mw, 0) / sum(capacity_mw) OVER same_fuel, 1 / count(*) OVER same_fuel) AS share
    FROM active_generator_fuels
    WHERE slot = 1
    WINDOW same_fuel AS (PARTITION BY plant_id, report_date, energy_source)
), parts AS (
    SELECT *, false AS is_residual
    FROM load_fuel_totals SEMI JOIN active_generator_fuels USING (plant_id, report_date, prime_mover, energy_source)
    UNION ALL BY NAME
    SELECT *, taker IS NULL AS is_residual
    FROM load_fuel_totals ANTI JOIN active_generator_fuels USING (plant_id, report_date, prime_mover, energy_source)
    LEFT JOIN takers USING (plant_id, report_date, energy_source)
)
SELECT plant_id, report_date, coalesce(taker, prime_mover) AS prime_mover, energy_source,
    sum(net_mwh * coalesce(share, 1)) AS net_mwh, sum(fuel_mmbtu * coalesce(share, 1)) AS fuel_mmbtu,
    sum(elec_mmbtu * coalesce(share, 1)) AS elec_mmbtu, bool_or(is_residual) AS is_residual
FROM parts
GROUP BY 1, 2, 3, 4
