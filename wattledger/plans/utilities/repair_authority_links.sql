WITH copies AS (
    SELECT authority_id, utility_id, state, split_part(raw_value, '|', 2)::INT AS report_year,
        l.report_year AS copied_from
    FROM build_authority_links l
    JOIN code_rules ON rule_set = 'authority_repair' AND split_part(raw_value, '|', 1) = authority_id::VARCHAR
        AND factor = l.report_year
)
SELECT * FROM copies
UNION ALL
SELECT *, NULL FROM build_authority_links ANTI JOIN copies USING (authority_id, report_year)
