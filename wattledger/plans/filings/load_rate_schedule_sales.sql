WITH facts AS (
    SELECT *, coalesce(residential_rate, commercial_rate, industrial_rate, 'total') AS member
    FROM extract_filing_facts
    WHERE concept IN ('rate_mwh', 'rate_revenue')
        AND list_count([residential_rate, commercial_rate, industrial_rate]) < 2
        AND start_date = make_date(report_year, 1, 1) AND end_date = make_date(report_year, 12, 31)
)
SELECT filer_id, report_year,
    CASE WHEN residential_rate IS NOT NULL THEN 'residential' WHEN commercial_rate IS NOT NULL THEN 'commercial'
        WHEN industrial_rate IS NOT NULL THEN 'industrial' ELSE 'total' END AS customer_class,
    folded(member) AS rate_name, max(as_number(value)) FILTER (WHERE concept = 'rate_mwh') AS sales_mwh,
    max(as_number(value)) FILTER (WHERE concept = 'rate_revenue') AS revenue_usd
FROM facts
GROUP BY 1, 2, 3, 4
