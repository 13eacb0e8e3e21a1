WITH fullest AS (
    SELECT * FROM detail_items WHERE schedule = 'depreciation'
    QUALIFY row_number() OVER (PARTITION BY filer_id, report_year, item ORDER BY list_count(
        [figures['in_service_usd'], figures['future_usd'], figures['leased_usd'], figures['total_usd']]
    ) DESC, row_id DESC) = 1
), facts AS (
    SELECT filer_id, report_year, figure, if(axes = '', 'total', clean_value) AS plant_status,
        CASE WHEN concept = 'accumulated_depreciation' AND start_date IS NULL THEN CASE end_date
                WHEN make_date(report_year - 1, 12, 31) THEN 'starting_balance'
                WHEN make_date(report_year, 12, 31) THEN 'ending_balance' END
            WHEN closes_year AND concept NOT IN ('starting_balance', 'ending_balance')
                AND concept IN (SELECT clean_value FROM detail_rules WHERE raw_value LIKE 'depreciation|%')
                THEN concept END AS item
    FROM detail_facts LEFT JOIN detail_rules ON rule_set = 'plant_status' AND raw_value = member
    WHERE axes IN ('', 'plant_status')
)
SELECT filer_id, report_year, era, item, plant_status, figures[plant_status || '_usd'] AS amount
FROM (SELECT *, unnest(['in_service', 'future', 'leased', 'total']) AS plant_status FROM fullest)
UNION ALL
SELECT filer_id, report_year, 'xml', item, plant_status, max(figure)
FROM facts WHERE item IS NOT NULL AND plant_status IS NOT NULL
GROUP BY ALL
