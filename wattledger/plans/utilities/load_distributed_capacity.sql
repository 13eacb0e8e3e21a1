WITH files AS (
    SELECT file_id, report_year, list_filter(regexp_split_to_array(content, '\r?\n'), lambda x: x != '') AS lines,
        greatest(try_cast(above.factor AS INT), 0) AS titles, greatest(try_cast(below.factor AS INT), 0) AS footers
    FROM source_files
    LEFT JOIN code_rules above ON above.rule_set = 'sheet_top' AND above.raw_value = report_year::VARCHAR
    LEFT JOIN code_rules below ON below.rule_set = 'sheet_bottom' AND below.raw_value = report_year::VARCHAR
    WHERE kind = 'sheet' AND report_year IS NOT NULL
), split AS (
    SELECT file_id, report_year, line_no - titles AS line_no,
        regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1) AS fields
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files) numbered
    WHERE numbered.line_no > titles AND numbered.line_no <= len(lines) - footers
), cells AS (
    SELECT file_id, report_year, line_no, trim(unnest(fields), '"') AS cell, generate_subscripts(fields, 1) AS place
    FROM split
), headers AS (
    SELECT file_id, clean_value AS name, min(place) AS place
    FROM cells JOIN code_rules ON rule_set = 'sheet_column' AND raw_value = tidy(cell)
    WHERE line_no = 1 AND clean_value IS NOT NULL
    GROUP BY ALL
), records AS (
    SELECT file_id, report_year, line_no, coalesce(max(as_code(cell)) FILTER (WHERE name = 'state'), 'UNK') AS state,
        max(as_number(cell)) FILTER (WHERE name = 'utility_id') AS utility,
        map(list(name), list(as_number(cell))) AS numbers
    FROM cells JOIN headers USING (file_id, place)
    WHERE line_no > 1
    GROUP BY 1, 2, 3
), latest AS (
    SELECT * FROM records WHERE utility = floor(utility) AND utility != 99999
    QUALIFY row_number() OVER (PARTITION BY utility, state, report_year ORDER BY file_id DESC, line_no) = 1
), classes AS (
    SELECT *, unnest(['pv', 'wind', 'storage']) AS technology
    FROM (SELECT *, unnest(['residential', 'commercial']) AS customer_class FROM latest)
)
SELECT utility::BIGINT AS utility_id, state, report_year, customer_class, technology,
    CASE WHEN report_year < 2010 THEN numbers[customer_class || '_' || technology || '_pct'] * numbers['total_mw'] / 100
        ELSE numbers[customer_class || '_' || technology || '_mw'] END AS capacity_mw
FROM classes
