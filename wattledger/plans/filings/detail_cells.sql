WITH latest AS (
    SELECT concat_ws('_', schedule, report_year, report_period, filer_id, supplement, row_no) AS record_id, *
    FROM detail_rows
    WHERE filer_id IS NOT NULL AND report_period = 12 AND supplement IS NOT NULL AND row_no IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY schedule, filer_id, report_year, supplement, row_no)
), cells AS (
    SELECT record_id, 'legacy' AS era, filer_id, report_year, schedule, row_no, row_id, concept, cell
    FROM latest UNPIVOT INCLUDE NULLS (cell FOR concept IN (
        COLUMNS(* EXCLUDE (record_id, row_id, schedule, filer_id, report_year, report_period, supplement, row_no))))
    UNION ALL
    SELECT concat_ws('_', 'xml', axes, report_year, filer_id, member), 'xml', filer_id, report_year, axes, NULL, NULL,
        concept, max(cell)
    FROM detail_facts
    WHERE closes_year
    GROUP BY filer_id, report_year, axes, member, concept
)
SELECT record_id, era, filer_id, report_year, schedule, row_no, row_id,
    map(list(concept), list(cell)) AS texts,
    map(list(concept), list(
        try_cast(regexp_extract(regexp_replace(cell, '^[\s\v*]*\.[\s\v*]*$', '0'), '[+-]?(\d+\.?\d*|\.\d+)') AS DOUBLE)
    )) AS figures
FROM cells
GROUP BY ALL
