WITH used AS (
    SELECT unnest(['prime_mover', 'energy_source', 'energy_source', 'energy_source', 'status']) AS rule_set,
        unnest([prime_mover, energy_source_1, energy_source_2, energy_source_3, status_key]) AS written
    FROM generator_reports
)
SELECT rule_set, raw_value, count(*) AS row_count
FROM (SELECT rule_set, as_code(written) AS raw_value FROM used)
ANTI JOIN code_rules USING (rule_set, raw_value)
WHERE raw_value IS NOT NULL
GROUP BY ALL
