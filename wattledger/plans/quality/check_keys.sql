WITH keyed AS (
    SELECT 'stack_hours' AS table_name, finite(heat_mmbtu)::VARCHAR AS checked,
        [monitor_plant_id::VARCHAR, clean_id(stack_id), trimmed(op_date), op_hour::VARCHAR] AS parts
    FROM stack_hours
    UNION ALL SELECT 'plant_filings', trimmed(plant_name), [plant_id::VARCHAR, report_year::VARCHAR] FROM plant_filings
    UNION ALL
    SELECT 'generator_filings', trimmed(capacity_mw), [plant_id::VARCHAR, clean_id(generator_id), report_year::VARCHAR]
    FROM generator_filings
    UNION ALL SELECT 'demand_days', finite(hour12)::VARCHAR, [respondent_id::VARCHAR, trimmed(plan_date)]
    FROM demand_days
), counted AS (
    SELECT table_name, list_count(parts) = len(parts) AS is_whole, count(*) AS held,
        count(DISTINCT CASE WHEN checked = '-0.0' AND table_name NOT LIKE '%filings' THEN '0.0' ELSE checked END)
            AS versions
    FROM keyed
    GROUP BY table_name, parts
)
SELECT table_name, coalesce(sum(held), 0)::BIGINT AS row_count,
    coalesce(sum(held) FILTER (WHERE NOT is_whole), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (WHERE is_whole AND held > 1) AS repeated_keys,
    coalesce(sum(held - 1) FILTER (WHERE is_whole), 0)::BIGINT AS surplus_rows,
    count(*) FILTER (WHERE is_whole AND versions > 1) AS conflicting_keys, null_key_rows + repeated_keys = 0 AS passed
FROM (SELECT unnest(['stack_hours', 'plant_filings', 'generator_filings', 'demand_days']) AS table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
