WITH weights AS (
    SELECT respondent_id, report_year, state, sum(population) AS people,
        sum(sum(population)) OVER (PARTITION BY respondent_id, report_year) AS everyone
    FROM respondent_counties
    GROUP BY 1, 2, 3
), demand AS (
    SELECT * FROM load_hourly_demand WHERE demand_mwh IS NOT NULL
    QUALIFY sum(demand_mwh) OVER (PARTITION BY respondent_id, report_year) > 0
), contributions AS (
    SELECT state, utc_time, report_year, demand_mwh * (people / everyone) AS part
    FROM demand JOIN weights USING (respondent_id, report_year)
    WHERE people > 0 AND everyone > 0
), scales AS (
    SELECT state, report_year, sold / estimated AS scale
    FROM (SELECT state, report_year, sum(part) AS estimated FROM contributions GROUP BY ALL)
    JOIN (SELECT state, report_year, sum(sales_mwh) AS sold FROM load_retail_sales GROUP BY ALL)
        USING (state, report_year)
    WHERE sold > 0 AND estimated > 0
)
SELECT state, utc_time, count(*) AS respondents, sum(part) AS demand_mwh, sum(part * scale) AS scaled_demand_mwh
FROM contributions LEFT JOIN scales USING (state, report_year)
GROUP BY 1, 2
