WITH burned AS (
    SELECT plant_id, boiler_id, prime_mover, energy_source, report_date, year(report_date) AS report_year,
        CASE WHEN list(month(report_date)) FILTER (WHERE fuel_mmbtu != 0) OVER whole_year IN ([1], [12])
            THEN sum(fuel_mmbtu) OVER whole_year / 12 ELSE fuel_mmbtu END AS fuel_mmbtu
    FROM load_boiler_fuel
    WINDOW whole_year AS (PARTITION BY plant_id, boiler_id, prime_mover, energy_source, year(report_date))
), fed AS (
    SELECT plant_id, boiler_id, report_year, generator_id, prime_mover,
        coalesce(coalesce(capacity_mw, 0) / sum(capacity_mw) OVER boiler, 1 / count(*) OVER boiler) AS share
    FROM infer_units JOIN load_generators USING (plant_id, generator_id, report_year)
    WINDOW boiler AS (PARTITION BY plant_id, boiler_id, report_year, prime_mover)
)
SELECT * FROM burned LEFT JOIN fed USING (plant_id, boiler_id, report_year, prime_mover) WHERE fuel_mmbtu IS NOT NULL
