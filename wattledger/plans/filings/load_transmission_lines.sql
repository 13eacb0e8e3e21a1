WITH records AS (
    SELECT *, texts['row_text'] AS one_end, texts['end_point'] AS other_end, texts['structure'] AS support
    FROM detail_cells WHERE schedule = 'transmission'
)
SELECT record_id, era, filer_id, report_year, trimmed(one_end) AS start_point, trimmed(other_end) AS end_point,
    trimmed(support) AS structure, figures['voltage_kv'] AS voltage_kv, figures['length_miles'] AS length_miles,
    figures['circuits'] AS circuits, figures['capex_total'] AS capex_total, figures['opex_total'] AS opex_total
FROM records
WHERE coalesce(voltage_kv, length_miles, circuits, capex_total, opex_total) IS NOT NULL
