WITH months AS (
    SELECT plant_id, generator_id, unnest(generate_series(
        make_date(min(report_year), 1, 1), make_date(max(report_year), 12, 1), INTERVAL 1 MONTH))::DATE AS report_date
    FROM load_generators
    GROUP BY plant_id, generator_id
), calendar AS (
    SELECT plant_id, generator_id, report_date, report_year AS attribute_year, status, prime_mover, capacity_mw
    FROM months JOIN load_generators USING (plant_id, generator_id)
    WHERE report_year <= year(report_date)
    QUALIFY report_year = max(report_year) OVER (PARTITION BY plant_id, generator_id, report_date)
)
SELECT *, CASE WHEN o.plant_id IS NULL THEN 'calendar_only' WHEN c.plant_id IS NULL THEN 'output_only' ELSE 'both' END
    AS matched
FROM calendar c FULL JOIN load_generator_output o USING (plant_id, generator_id, report_date)
