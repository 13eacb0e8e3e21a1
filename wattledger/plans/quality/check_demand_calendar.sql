WITH years AS (
    SELECT respondent_id, report_year, count(*) FILTER (WHERE year(local_day) IS DISTINCT FROM report_year) AS bad_rows
    FROM dated_days
    GROUP BY ALL
), calendar AS (
    SELECT *, unnest(generate_series(make_date(report_year, 1, 1), make_date(report_year, 12, 31),
        INTERVAL 1 DAY))::DATE
        AS local_day
    FROM years
)
SELECT respondent_id, report_year, bad_rows, count(held) AS days_reported, count(*) - count(held) AS days_missing,
    count(*) FILTER (WHERE held > 1) AS days_repeated, min(local_day) FILTER (WHERE held IS NULL) AS first_missing,
    bad_rows + days_missing + days_repeated = 0 AS passed
FROM calendar
LEFT JOIN (SELECT respondent_id, report_year, local_day, count(*) AS held FROM dated_days GROUP BY ALL)
    USING (respondent_id, report_year, local_day)
GROUP BY 1, 2, 3
