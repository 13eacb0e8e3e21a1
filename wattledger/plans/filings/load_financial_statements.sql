WITH item_rules AS (
    SELECT string_split(raw_value, '|') AS parts, clean_value AS item FROM code_rules WHERE rule_set = 'line_item'
), mapped AS (
    SELECT r.*, item
    FROM convert_legacy_archives r
    JOIN item_rules ON parts[1] = schedule AND parts[2] = row_no::VARCHAR AND try_cast(parts[3] AS INT) <= report_year
    WHERE report_period = 12
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY try_cast(parts[3] AS INT) DESC) = 1
), facts AS (
    SELECT filer_id, report_year, item, substr(concept, length(item) + 1) AS ending, as_number(value) AS figure,
        CASE WHEN start_date IS NULL AND end_date = make_date(report_year - 1, 12, 31) THEN 'start'
            WHEN start_date IS NULL AND end_date = make_date(report_year, 12, 31) THEN 'end'
            WHEN start_date = make_date(report_year, 1, 1) AND end_date = make_date(report_year, 12, 31) THEN 'year'
        END AS period
    FROM extract_filing_facts JOIN (SELECT DISTINCT item FROM item_rules) ON starts_with(concept, item)
    WHERE coalesce(plant_axis, fuel_axis, residential_rate, commercial_rate, industrial_rate) IS NULL
), items AS (
    SELECT filer_id, report_year, 'legacy' AS era, item, start_balance, additions, retirements, end_balance, amount
    FROM mapped
    WHERE item IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filer_id, report_year, item
        ORDER BY list_count([start_balance, additions, retirements, end_balance, amount]) DESC, row_id DESC) = 1
    UNION ALL
    SELECT filer_id, report_year, 'xml', item, max(figure) FILTER (WHERE ending = '' AND period = 'start'),
        max(figure) FILTER (WHERE ending = '_additions' AND period = 'year'),
        max(figure) FILTER (WHERE ending = '_retirements' AND period = 'year'),
        max(figure) FILTER (WHERE ending = '' AND period = 'end'),
        max(figure) FILTER (WHERE ending = '_amount' AND period = 'year')
    FROM facts
    GROUP BY filer_id, report_year, item
)
SELECT * FROM items WHERE coalesce(start_balance, additions, retirements, end_balance, amount) IS NOT NULL
