WITH cells AS (
    SELECT row_id, respondent_id, report_year, local_day, clean_value AS timezone, trunc(factor)::INT AS utc_offset,
        unnest(range(24)) AS local_hour, unnest(list_value(*COLUMNS('^hour([01]\d|2[0-4])$'))) AS cell
    FROM dated_days JOIN code_rules ON rule_set = 'zone_code' AND raw_value = as_code(zone_code) AND isfinite(factor)
    WHERE respondent_id NOT BETWEEN 99991 AND 99995 AND local_day IS NOT NULL
)
SELECT respondent_id, local_day + to_hours(local_hour - utc_offset) AS utc_time, report_year, timezone, utc_offset,
    finite(cell) AS demand_mwh
FROM cells
QUALIFY row_number() OVER (PARTITION BY respondent_id, utc_time ORDER BY row_id) = 1
