WITH lines AS (
    SELECT file_id, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
    FROM (SELECT file_id, string_split(content, chr(10)) AS pieces FROM source_files WHERE kind = 'series')
), objects AS (
    SELECT file_id, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM lines
), latest AS (
    SELECT line, regexp_extract(json_extract_string(line, '$.series_id'),
        '^ELEC\.(COST_BTU|RECEIPTS_BTU)\.([^-.]+)-([^-.]+)-([^-.]+)\.([MQA])$',
        ['measure', 'fuel', 'area', 'sector', 'frequency']) AS id
    FROM objects
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(line, '$.series_id')
        ORDER BY json_extract_string(line, '$.last_updated') DESC NULLS LAST, file_id DESC, line_no DESC) = 1
), pairs AS (
    SELECT id, json_extract_string(pair, '$[0]') AS period,
        try_cast(json_extract_string(pair, '$[1]') AS DOUBLE) AS amount
    FROM (SELECT id, unnest(json_extract(line, '$.data[*]')) AS pair FROM latest)
), dated AS (
    SELECT id, finite(amount) AS amount, make_date(period[1:4]::INT, CASE WHEN length(period) = 4 THEN 1
        WHEN period[5] = 'Q' THEN period[6]::INT * 3 - 2 ELSE period[5:6]::INT END, 1) AS report_date
    FROM pairs
    WHERE regexp_full_match(period, '\d{4}(Q[1-4]|0[1-9]|1[0-2])?')
)
SELECT f.clean_value AS fuel, id.area AS area, s.clean_value AS sector,
    CASE id.frequency WHEN 'M' THEN 'monthly' WHEN 'Q' THEN 'quarterly' ELSE 'annual' END AS frequency,
    report_date, max(f.label) AS fuel_type, max(amount) FILTER (WHERE id.measure = 'COST_BTU') AS cost_per_mmbtu,
    max(amount) FILTER (WHERE id.measure = 'RECEIPTS_BTU') * 1000 AS received_mmbtu
FROM dated
JOIN code_rules f ON f.rule_set = 'series_fuel' AND f.raw_value = id.fuel AND f.clean_value IS NOT NULL
JOIN code_rules s ON s.rule_set = 'series_sector' AND s.raw_value = id.sector AND s.clean_value IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
