WITH mentions AS (
    SELECT sheet AS origin, utility_id, report_year, trimmed(utility_name) AS name, as_code(state) AS state,
        NULL AS plant_id
    FROM utility_surveys WHERE sheet IN ('sales', 'territory')
    UNION ALL SELECT 'plants', utility_id, report_year, trimmed(utility_name), NULL, plant_id FROM plant_filings
    UNION ALL SELECT 'generators', utility_id, report_year, trimmed(utility_name), NULL, NULL FROM generator_filings
)
SELECT utility_id, report_year, bool_or(origin = 'sales') AS in_sales, bool_or(origin = 'territory') AS in_territory,
    bool_or(origin = 'plants') AS in_plants, bool_or(origin = 'generators') AS in_generators,
    count(DISTINCT origin) = 4 AS in_all, count(DISTINCT plant_id) AS plants,
    count(DISTINCT state) FILTER (WHERE origin = 'sales') AS states,
    string_agg(DISTINCT plain, '|' ORDER BY plain) AS names, count(DISTINCT plain) > 1 AS names_conflict
FROM (SELECT *, nullif(folded(name), '') AS plain FROM mentions WHERE utility_id IS NOT NULL)
GROUP BY 1, 2
