WITH closings AS (
    SELECT filer_id, item, report_year + 1 AS report_year, end_balance AS carried
    FROM load_financial_statements
    QUALIFY era = max(era) OVER (PARTITION BY filer_id, item, report_year)
), checks AS (
    SELECT filer_id, report_year, era, item, 'movement' AS check_name, end_balance AS reported,
        start_balance + CASE WHEN item = 'cash' THEN change ELSE coalesce(additions, 0) - coalesce(retirements, 0) END
            AS computed
    FROM load_financial_statements
    LEFT JOIN (SELECT filer_id, report_year, era, amount AS change FROM load_financial_statements
        WHERE item = 'cash_change')
        USING (filer_id, report_year, era)
    WHERE item = 'cash' OR additions IS NOT NULL OR retirements IS NOT NULL
    UNION ALL
    SELECT filer_id, report_year, era, item, 'carry_over', start_balance, carried
    FROM load_financial_statements JOIN closings USING (filer_id, item, report_year)
)
SELECT *, abs(reported - computed) <= 1e-8 + 1e-5 * abs(computed) AS passed
FROM checks
WHERE reported IS NOT NULL AND computed IS NOT NULL
