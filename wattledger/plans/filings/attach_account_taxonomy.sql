WITH files AS (
    SELECT file_id, json_extract(CASE WHEN json_valid(content) THEN content END, '$[*].concepts[*]') AS concepts
    FROM source_files
    WHERE kind = 'taxonomy'
), taxonomy AS (
    SELECT json_extract_string(concept, '$.name') AS item,
        json_extract_string(concept, '$.references.account') AS account,
        json_extract_string(concept, '$.balance') AS balance_side,
        CASE WHEN json_array_length(concept, '$.calculations') > 0 THEN 'calculated' ELSE 'reported' END AS value_type
    FROM (SELECT file_id, unnest(concepts) AS concept, generate_subscripts(concepts, 1) AS place FROM files)
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY file_id DESC, place) = 1
), sided AS (
    SELECT *, CASE WHEN balance_side = 'credit' THEN -1 ELSE 1 END AS side
    FROM load_financial_statements LEFT JOIN taxonomy USING (item)
)
SELECT filer_id, report_year, era, item, account, balance_side, value_type, side * start_balance AS start_balance,
    side * additions AS additions, -side * retirements AS retirements, side * end_balance AS end_balance,
    side * amount AS amount
FROM sided
