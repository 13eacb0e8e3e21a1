WITH reports AS (
    SELECT 1 AS origin, row_id, utility_id, utility_name, report_year FROM plant_filings
    UNION SELECT 2, row_id, utility_id, utility_name, report_year FROM generator_filings
    UNION SELECT 3, row_id, utility_id, utility_name, report_year FROM utility_surveys
    UNION SELECT 4, row_id, owner_id, owner_name, report_year FROM generator_links WHERE sheet = 'owner'
), tallies AS (
    SELECT utility_id, name, count(name) AS votes, min(report_year) AS first_year, max(report_year) AS last_year
    FROM (SELECT *, trimmed(utility_name) AS name FROM reports WHERE utility_id NOT IN (88888, 99999))
    GROUP BY ALL
)
SELECT utility_id, first(name ORDER BY t.votes DESC, name) AS utility_name, sum(t.votes)::BIGINT AS votes,
    max(t.votes) / nullif(sum(t.votes), 0) AS name_share, min(first_year) AS first_year, max(last_year) AS last_year
FROM tallies t
GROUP BY utility_id
