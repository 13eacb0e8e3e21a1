WITH greatest_rows AS (
    SELECT filer_id, report_year, item, if(label IN ('previous', 'current'), label, 'plain') AS part,
        figures['start_balance'] AS opening, figures['amount'] AS figure
    FROM detail_items WHERE schedule = 'retained_earnings'
    QUALIFY row_number() OVER (PARTITION BY filer_id, report_year, item, part
        ORDER BY opening DESC NULLS LAST, figure DESC NULLS LAST) = 1
), legacy AS (
    SELECT filer_id, report_year, item, max(opening) FILTER (part = 'current') AS own_start,
        max(figure) FILTER (part = 'previous') AS carried, max(opening) FILTER (part = 'plain') AS plain_start,
        max(figure) FILTER (part = 'current') AS end_balance, max(figure) FILTER (part = 'plain') AS amount
    FROM greatest_rows GROUP BY ALL
), facts AS (
    SELECT filer_id, report_year, clean_value AS item, figure, CASE
        WHEN concept = item AND start_date IS NULL AND end_date = make_date(report_year - 1, 12, 31) THEN 'start'
        WHEN concept = item AND start_date IS NULL AND closes_year THEN 'end'
        WHEN concept != item AND start_date IS NOT NULL AND closes_year THEN 'amount' END AS measure
    FROM detail_facts JOIN detail_rules ON concept IN (clean_value, clean_value || '_amount')
    WHERE axes = '' AND raw_value LIKE 'retained_earnings|%'
)
SELECT filer_id, report_year, 'legacy' AS era, item, coalesce(own_start, carried, plain_start) AS start_balance,
    end_balance, amount, coalesce(abs(own_start - carried) > 1e-8 + 1e-5 * abs(carried), false) AS is_mismatch
FROM legacy
UNION ALL
SELECT filer_id, report_year, 'xml', item, max(figure) FILTER (measure = 'start'), max(figure) FILTER (measure = 'end'),
    max(figure) FILTER (measure = 'amount'), false
FROM facts WHERE measure IS NOT NULL
GROUP BY filer_id, report_year, item
