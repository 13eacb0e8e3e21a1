WITH steps AS (
    SELECT *, CASE WHEN flag IS NULL THEN demand_mwh END AS x, x - lag(x) OVER series AS rise,
        x - lead(x) OVER series AS fall
    FROM flag_local_outliers
    WINDOW series AS (PARTITION BY respondent_id ORDER BY utc_time)
)
SELECT respondent_id, utc_time, report_year, demand_mwh,
    quantile_cont(rise, 0.75) OVER ten_days - quantile_cont(rise, 0.25) OVER ten_days AS step_spread,
    CASE WHEN rise * fall > 0 AND least(abs(rise), abs(fall)) > 2 * step_spread THEN 'DOUBLE_DELTA'
        ELSE flag END AS flag
FROM steps
WINDOW ten_days AS (PARTITION BY respondent_id ORDER BY utc_time ROWS BETWEEN 120 PRECEDING AND 119 FOLLOWING)
