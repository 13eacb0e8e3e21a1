WITH filed AS (
    SELECT sheet, report_year, nullif(nullif(utility_id, 88888), 99999) AS utility_id,
        nullif(nullif(authority_id, 88888), 99999) AS authority_id, as_code(state) AS state,
        as_code(authority_code) AS authority_code
    FROM utility_surveys
), authorities AS (
    SELECT authority_id, report_year, coalesce(authority_code, (
        SELECT first(later.authority_code ORDER BY later.report_year, later.authority_code)
        FROM filed later
        WHERE later.sheet = 'authority' AND later.authority_id = a.authority_id AND later.report_year > a.report_year
            AND later.authority_code IS NOT NULL)) AS authority_code
    FROM filed a
    WHERE sheet = 'authority' AND report_year >= 2013
), links AS (
    SELECT a.authority_id, utility_id, served.state, report_year
    FROM filed a
    LEFT JOIN (SELECT * FROM filed WHERE sheet IN ('sales', 'territory') AND state IS NOT NULL) served
        USING (utility_id, report_year)
    WHERE a.sheet = 'authority' AND report_year <= 2012
    UNION ALL
    SELECT a.authority_id, utility_id, state, report_year
    FROM filed JOIN authorities a USING (authority_code, report_year)
    WHERE sheet = 'sales'
)
SELECT DISTINCT authority_id, utility_id, coalesce(state, 'UNK') AS state, report_year
FROM links
WHERE authority_id IS NOT NULL AND utility_id IS NOT NULL
