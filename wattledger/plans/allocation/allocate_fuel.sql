WITH members AS (
    SELECT a.*, t.fuel_mmbtu AS total, t.elec_mmbtu AS electric_total, b.fuel_mmbtu AS own,
        sum(b.fuel_mmbtu) OVER whole AS reported, bool_and(b.fuel_mmbtu IS NOT NULL) OVER whole AS all_report,
        coalesce(coalesce(capacity_mw, 0) / sum(capacity_mw) OVER whole, 1 / count(*) OVER whole) AS share_of_all,
        coalesce(coalesce(capacity_mw, 0) / sum(capacity_mw) OVER alike, 1 / count(*) OVER alike) AS share_of_silent
    FROM active_generator_fuels a
    LEFT JOIN reallocate_orphan_totals t USING (plant_id, report_date, prime_mover, energy_source)
    LEFT JOIN allocate_boiler_fuel b USING (plant_id, generator_id, report_date, energy_source)
    WINDOW whole AS (PARTITION BY plant_id, report_date, prime_mover, energy_source),
        alike AS (PARTITION BY plant_id, report_date, prime_mover, energy_source, b.fuel_mmbtu IS NULL)
), shares AS (
    SELECT *, CASE
        WHEN all_report AND reported != 0 THEN own / reported
        WHEN NOT all_report AND reported IS NOT NULL AND total != 0
            THEN coalesce(own / total, greatest(1 - reported / total, 0) * share_of_silent)
        ELSE share_of_all END AS share
    FROM members
)
SELECT plant_id, generator_id, report_date, energy_source, prime_mover, total * share AS fuel_mmbtu,
    electric_total * share AS elec_mmbtu
FROM shares
