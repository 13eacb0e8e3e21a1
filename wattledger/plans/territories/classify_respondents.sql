WITH reports AS (
    SELECT * FROM demand_days WHERE respondent_id NOT BETWEEN 99991 AND 99995
), respondents AS (
    SELECT respondent_id, arg_max(entity_code, row_id) FILTER (WHERE entity_code != 0) AS entity_code
    FROM reports
    GROUP BY 1
)
SELECT respondent_id, report_year, entity_code,
    CASE WHEN entity_code IN (SELECT authority_id FROM utility_surveys) THEN 'authority'
        WHEN entity_code IN (SELECT utility_id FROM utility_surveys) THEN 'utility' END AS respondent_type
FROM (SELECT *, unnest((SELECT list(DISTINCT report_year) FROM reports)) AS report_year FROM respondents)
