WITH filled AS (
    SELECT *,
        coalesce(prime_mover, CASE WHEN energy_source = 'NUC' THEN 'ST'
            WHEN count(DISTINCT prime_mover) OVER plant = 1 THEN min(prime_mover) OVER plant ELSE 'UNK' END) AS mover,
        CASE WHEN energy_source != 'NUC' THEN 'none' ELSE coalesce(nuclear_unit_id, CASE
            WHEN count(DISTINCT nuclear_unit_id) OVER fuel = 1 THEN min(nuclear_unit_id) OVER fuel ELSE 'UNK' END)
        END AS reactor
    FROM sheet_months
    WHERE sheet = 'totals' AND plant_id != 99999 AND energy_source IS NOT NULL
    WINDOW plant AS (PARTITION BY plant_id), fuel AS (PARTITION BY plant_id, energy_source)
)
SELECT plant_id, report_date, mover AS prime_mover, energy_source, reactor AS nuclear_unit_id,
    max(fuel_type) AS fuel_type, sum(f.fuel_units) AS fuel_units,
    CASE WHEN count(*) = 1 THEN max(mmbtu_per_unit) ELSE sum(f.fuel_mmbtu) / nullif(sum(f.fuel_units), 0) END
        AS mmbtu_per_unit,
    sum(f.fuel_mmbtu) AS fuel_mmbtu, sum(elec_mmbtu) AS elec_mmbtu, sum(net_mwh) AS net_mwh
FROM filled f
WHERE coalesce(f.fuel_units, f.mmbtu_per_unit, f.fuel_mmbtu, f.elec_mmbtu, f.net_mwh) IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
