SELECT respondent_id, report_year, count(*) AS hours, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    avg(miss / demand_mwh) AS mean_relative_error, avg(abs(miss / demand_mwh)) AS mean_abs_relative_error
FROM (SELECT *, prediction - demand_mwh AS miss FROM flag_local_outliers)
WHERE flag IS NULL AND miss IS NOT NULL
GROUP BY 1, 2
