WITH texts AS (
    SELECT utility_id, report_year, coalesce(as_code(state), 'UNK') AS state, unnest([true, false]) AS is_home,
        unnest([home_region, operating_regions]) AS listed
    FROM utility_surveys
    WHERE sheet = 'sales' AND utility_id IS NOT NULL
), regions AS (
    SELECT utility_id, report_year, state, clean_value AS region, bool_or(is_home) AS at_home,
        bool_or(NOT is_home) AS operates
    FROM (SELECT *, unnest(regexp_extract_all(upper(listed), '[A-Z]+')) AS spelling FROM texts)
    JOIN code_rules ON rule_set = 'region' AND raw_value = spelling AND clean_value IS NOT NULL
    GROUP BY ALL
)
SELECT utility_id, report_year, state, string_agg(region, '_' ORDER BY region) FILTER (WHERE at_home) AS home_regions,
    coalesce(string_agg(region, '_' ORDER BY region) FILTER (WHERE operates), 'UNK') AS operating_regions
FROM regions
GROUP BY 1, 2, 3
HAVING bool_or(at_home) AND NOT bool_or(at_home AND operates)
