WITH grid AS (
    SELECT respondent_id, unnest(generate_series(min(utc_time), max(utc_time), INTERVAL 1 HOUR)) AS utc_time
    FROM load_hourly_demand
    GROUP BY respondent_id
), impossible AS (
    SELECT respondent_id, utc_time, last_value(report_year IGNORE NULLS) OVER series AS report_year, demand_mwh,
        CASE WHEN demand_mwh <= 0 THEN 'NEGATIVE_OR_ZERO'
            WHEN demand_mwh = lag(demand_mwh) OVER series AND demand_mwh = lag(demand_mwh, 2) OVER series
            THEN 'IDENTICAL_RUN' END AS flag
    FROM grid LEFT JOIN load_hourly_demand USING (respondent_id, utc_time)
    WINDOW series AS (PARTITION BY respondent_id ORDER BY utc_time)
), compared AS (
    SELECT *, CASE WHEN flag IS NULL THEN demand_mwh END AS x, median(x) OVER (PARTITION BY respondent_id) AS middle,
        abs(x - middle) > 9 * middle AS is_far
    FROM impossible
)
SELECT respondent_id, utc_time, report_year, demand_mwh,
    CASE WHEN x IS NULL THEN flag WHEN is_far THEN 'GLOBAL_OUTLIER'
        WHEN lag(is_far) OVER series OR lead(is_far) OVER series THEN 'GLOBAL_OUTLIER_NEIGHBOR' END AS flag
FROM compared
WINDOW series AS (PARTITION BY respondent_id ORDER BY utc_time)
