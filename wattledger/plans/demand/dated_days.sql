SELECT *, try_strptime(regexp_extract(trimmed(plan_date), '^(\d\d?/\d\d?/\d{4})( |$)', 1), '%m/%d/%Y')::DATE
    AS local_day
FROM demand_days
WHERE respondent_id IS NOT NULL
