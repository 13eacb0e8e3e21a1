WITH levels AS (
    SELECT *, CASE WHEN flag IS NULL THEN demand_mwh END AS x,
        median(x) OVER (series ROWS BETWEEN 24 PRECEDING AND 23 FOLLOWING) AS near,
        median(x) OVER (series ROWS BETWEEN 240 PRECEDING AND 239 FOLLOWING) AS far
    FROM flag_basic_anomalies
    WINDOW series AS (PARTITION BY respondent_id ORDER BY utc_time)
), predicted AS (
    SELECT *, near * (1 + median(x - near) OVER same_hour / far) AS prediction,
        quantile_cont(x - near, 0.75) OVER ten_days - quantile_cont(x - near, 0.25) OVER ten_days AS spread
    FROM levels
    WINDOW ten_days AS (PARTITION BY respondent_id ORDER BY utc_time ROWS BETWEEN 120 PRECEDING AND 119 FOLLOWING),
        same_hour AS (
            PARTITION BY respondent_id, hour(utc_time) ORDER BY utc_time ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
)
SELECT respondent_id, utc_time, report_year, demand_mwh, prediction, spread,
    CASE WHEN x > prediction + 3.5 * spread THEN 'LOCAL_OUTLIER_HIGH'
        WHEN x < prediction - 2.5 * spread THEN 'LOCAL_OUTLIER_LOW' ELSE flag END AS flag
FROM predicted
