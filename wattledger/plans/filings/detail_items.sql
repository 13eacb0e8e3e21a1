SELECT *, clean_value AS item
FROM detail_cells JOIN detail_rules ON rule_set = 'line_item' AND era = 'legacy'
    AND starts_with(raw_value, schedule || '|' || row_no || '|')
    AND try_cast(split_part(raw_value, '|', 3) AS INT) <= report_year
QUALIFY raw_value = max(raw_value) OVER (PARTITION BY record_id) AND item IS NOT NULL
