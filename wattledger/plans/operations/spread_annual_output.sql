WITH judged AS (
    SELECT *, sum(net_mwh) OVER whole_year AS total,
        coalesce(list(month(report_date)) FILTER (WHERE net_mwh != 0) OVER whole_year IN ([1], [12]), false)
            AS was_spread
    FROM load_generator_output
    WINDOW whole_year AS (PARTITION BY plant_id, generator_id, year(report_date))
)
SELECT plant_id, generator_id, report_date, CASE WHEN was_spread THEN total / 12 ELSE net_mwh END AS net_mwh, was_spread
FROM judged
