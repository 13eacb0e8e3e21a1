WITH lines AS (
    SELECT record_id, filer_id, report_year, folded(row_text) AS line_text,
        coalesce(year_built, capacity_mw, net_kwh, opex_total) IS NULL AS is_empty,
        row_number() OVER in_order::INT AS page_position, lead(row_no) OVER in_order IS NULL AS ends_page,
        count(coalesce(year_built, capacity_mw, net_kwh, opex_total)) OVER in_order AS run_no
    FROM convert_legacy_archives
    WHERE schedule = 'small' AND report_period = 12
    WINDOW in_order AS (PARTITION BY filer_id, report_year ORDER BY supplement, row_no)
), runs AS (
    SELECT *, count(*) OVER run AS run_length, page_position = max(page_position) OVER run AS ends_run,
        CASE WHEN contains(line_text, 'total') THEN 'total'
            WHEN is_empty AND regexp_matches(line_text, 'hydro|internal|wind|solar|gas|diesel|steam|other|renewable')
                AND NOT regexp_matches(line_text, '[#*@]') THEN 'header'
            ELSE 'plant' END AS first_type
    FROM lines
    WINDOW run AS (PARTITION BY filer_id, report_year, run_no, is_empty)
)
SELECT record_id, filer_id, report_year, page_position, line_text,
    CASE WHEN is_empty AND (run_length > 1 OR ends_page) AND NOT (ends_run AND first_type = 'header' AND NOT ends_page)
        THEN 'note' ELSE first_type END AS row_type
FROM runs
