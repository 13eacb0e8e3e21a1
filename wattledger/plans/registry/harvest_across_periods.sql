WITH mappings AS (
    SELECT monitor_plant_id, stack_id, min(plant_id) AS mapped, count(DISTINCT plant_id) AS plants
    FROM clean_links
    WHERE sheet = 'crosswalk'
    GROUP BY ALL
), readings AS (
    SELECT DISTINCT row_id, monitor_plant_id, clean_id(stack_id) AS stack_id, op_date, facility_name, state
    FROM stack_hours
    WHERE regexp_full_match(op_date, '\d\d-\d\d-\d{4}') AND op_date NOT LIKE '%0000'
), mentions AS (
    SELECT 'sheets' AS origin, plant_id, make_date(report_year, 1, 1) AS dated, plant_name, state, utility_id
    FROM plant_filings
    UNION ALL
    SELECT 'deliveries', plant_id, make_date(report_year, report_month, 1), plant_name, state, NULL
    FROM fuel_receipts
    WHERE report_month BETWEEN 1 AND 12
    UNION ALL
    SELECT 'readings', coalesce(mapped, monitor_plant_id), try_strptime(op_date, '%m-%d-%Y')::DATE,
        facility_name, state, NULL
    FROM readings
    LEFT JOIN mappings USING (monitor_plant_id, stack_id)
    WHERE coalesce(plants, 0) < 2 AND monitor_plant_id IS NOT NULL AND stack_id IS NOT NULL
), ballots AS (
    SELECT period, plant_id, date_trunc(period, dated)::DATE AS period_start, origin,
        trimmed(plant_name) AS plant_name, as_code(state) AS state, utility_id
    FROM mentions, unnest(['year', 'quarter', 'month']) periods(period)
    WHERE plant_id IS NOT NULL AND dated IS NOT NULL AND (period = 'year' OR origin != 'sheets')
), judged AS (
    SELECT *,
        10 * count(*) OVER (PARTITION BY period, plant_id, period_start, plant_name)
            >= 7 * count(plant_name) OVER whole AS name_wins,
        10 * count(*) OVER (PARTITION BY period, plant_id, period_start, state)
            >= 7 * count(state) OVER whole AS state_wins,
        10 * count(*) OVER (PARTITION BY period, plant_id, period_start, utility_id)
            >= 7 * count(utility_id) OVER whole AS utility_wins
    FROM ballots
    WINDOW whole AS (PARTITION BY period, plant_id, period_start)
)
SELECT period, plant_id, period_start, count(*) AS reports, count(DISTINCT origin) AS sources,
    min(plant_name) FILTER (name_wins) AS plant_name, min(state) FILTER (state_wins) AS state,
    min(utility_id) FILTER (utility_wins) AS utility_id,
    (count(plant_name) > 0 AND count(plant_name) FILTER (name_wins) = 0)::BIGINT
        + (count(state) > 0 AND count(state) FILTER (state_wins) = 0)::BIGINT
        + (count(utility_id) > 0 AND count(utility_id) FILTER (utility_wins) = 0)::BIGINT AS conflicts
FROM judged
GROUP BY period, plant_id, period_start
