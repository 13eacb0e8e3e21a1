WITH labels AS (
    SELECT schedule, row_no, report_year, trimmed(row_text) AS row_label
    FROM schedule_rows
    WHERE schedule IN ('plant_in_service', 'balance_sheet', 'income', 'cash_flow')
        AND row_no IS NOT NULL AND row_label IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY schedule, row_no, report_year ORDER BY count(*) DESC, row_label) = 1
)
SELECT *, lag(row_label) OVER (PARTITION BY schedule, row_no ORDER BY report_year) AS previous_label
FROM labels
QUALIFY row_label IS DISTINCT FROM previous_label
