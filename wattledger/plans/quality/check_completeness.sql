WITH texts AS (
    SELECT row_id, report_year, COLUMNS(* EXCLUDE (row_id, report_year))::VARCHAR
    FROM (SELECT * REPLACE (finite(latitude) AS latitude, finite(longitude) AS longitude) FROM plant_filings)
), cells AS (
    SELECT row_id, report_year, column_name, (trimmed(cell) IS NULL)::INT AS is_missing
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, report_year))))
), counts AS (
    SELECT report_year, column_name, count(*) AS row_count, sum(is_missing)::BIGINT AS missing_count,
        row_count = missing_count AS all_missing, count(*) FILTER (WHERE missing_share > 0.9) AS sparse_rows
    FROM (SELECT *, avg(is_missing) OVER (PARTITION BY row_id) AS missing_share FROM cells)
    GROUP BY 1, 2
)
SELECT *, 105 * row_count >= 100 * lag(row_count) OVER years AND 100 * row_count <= 105 * lag(row_count) OVER years
    AS row_count_ok
FROM counts
WINDOW years AS (PARTITION BY column_name ORDER BY report_year)
