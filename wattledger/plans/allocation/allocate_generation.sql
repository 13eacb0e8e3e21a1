WITH members AS (
    SELECT a.*, net_mwh AS total, sum(reported_mwh) OVER whole AS reported,
        bool_and(reported_mwh IS NOT NULL) OVER whole OR bool_or(reported_mwh >= net_mwh) OVER whole AS is_scaled,
        coalesce(coalesce(capacity_mw, 0) / sum(capacity_mw) OVER whole, 1 / count(*) OVER whole) AS share_of_all,
        coalesce(coalesce(capacity_mw, 0) / sum(capacity_mw) OVER alike, 1 / count(*) OVER alike) AS share_of_silent
    FROM active_generator_fuels a
    LEFT JOIN reallocate_orphan_totals USING (plant_id, report_date, prime_mover, energy_source)
    WINDOW whole AS (PARTITION BY plant_id, report_date, prime_mover, energy_source),
        alike AS (PARTITION BY plant_id, report_date, prime_mover, energy_source, reported_mwh IS NULL)
)
SELECT plant_id, generator_id, report_date, energy_source, prime_mover, CASE
    WHEN total IS NULL THEN NULL
    WHEN is_scaled AND reported != 0 THEN total * coalesce(reported_mwh, 0) / reported
    WHEN is_scaled OR reported IS NULL THEN total * share_of_all
    ELSE coalesce(reported_mwh, (total - reported) * share_of_silent) END AS net_mwh
FROM members
