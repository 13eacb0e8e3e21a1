WITH mentions AS (
    SELECT plant_id, clean_id(boiler_id) AS boiler_id, report_year, clean_value AS mover
    FROM monthly_sheets LEFT JOIN code_rules ON rule_set = 'prime_mover' AND raw_value = as_code(prime_mover)
    UNION SELECT plant_id, boiler_id, report_year, NULL FROM clean_links
)
SELECT plant_id, boiler_id,
    CASE WHEN 10 * list_max(map_values(histogram(mover))) > 7 * count(mover) THEN mode(mover) END AS prime_mover,
    min(report_year) AS first_year, max(report_year) AS last_year
FROM mentions
WHERE plant_id IS NOT NULL AND boiler_id IS NOT NULL
GROUP BY 1, 2
