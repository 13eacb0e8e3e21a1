WITH problems AS (
    SELECT respondent_id, utc_time, CASE WHEN demand_mwh IS NULL THEN 'MISSING' ELSE flag END AS problem,
        utc_time - to_hours(row_number() OVER (PARTITION BY respondent_id, problem ORDER BY utc_time)) AS run
    FROM flag_basic_anomalies
)
SELECT respondent_id, min(utc_time) AS start_time, count(*) AS hours, problem
FROM problems
WHERE problem IS NOT NULL
GROUP BY respondent_id, problem, run
