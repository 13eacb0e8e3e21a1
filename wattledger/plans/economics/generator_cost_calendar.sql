WITH known AS (
    SELECT g.plant_id, g.generator_id, coalesce(c.report_date, make_date(report_year, 1, 1)) AS source_date,
        c.report_date IS NOT NULL AS has_cost_row, utility_id, status, fuel_type, capacity_mw,
        c.* EXCLUDE (plant_id, generator_id, report_date)
    FROM load_generators g
    LEFT JOIN generator_marginal_cost c
        ON c.plant_id = g.plant_id AND c.generator_id = g.generator_id AND year(c.report_date) = report_year
), months AS (
    SELECT plant_id, generator_id,
        unnest(generate_series(min(source_date), make_date(year(max(source_date)), 12, 1), INTERVAL 1 MONTH))::DATE
            AS report_date
    FROM known
    GROUP BY 1, 2
)
SELECT * FROM months JOIN known USING (plant_id, generator_id)
WHERE source_date <= report_date
QUALIFY source_date = max(source_date) OVER (PARTITION BY plant_id, generator_id, report_date)
