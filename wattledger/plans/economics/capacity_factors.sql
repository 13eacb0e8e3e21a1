WITH factors AS (
    SELECT o.*, capacity_mw, net_mwh / (capacity_mw * (24 * day(last_day(report_date)))) AS factor
    FROM load_generator_output o
    LEFT JOIN load_generators g
        ON g.plant_id = o.plant_id AND g.generator_id = o.generator_id AND report_year = year(report_date)
)
SELECT * EXCLUDE (factor), CASE WHEN factor BETWEEN 0 AND 1.5 THEN factor END AS capacity_factor FROM factors
