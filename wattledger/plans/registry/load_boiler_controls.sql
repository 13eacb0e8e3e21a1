WITH latest AS (
    SELECT *, list_filter([
        CASE WHEN as_code(has_baghouse) = 'Y' THEN 'baghouse' END,
        CASE WHEN as_code(has_scrubber) = 'Y' THEN 'scrubber' END,
        CASE WHEN as_code(has_sorbent) = 'Y' THEN 'sorbent' END], lambda x: x IS NOT NULL) AS fitted
    FROM clean_links
    WHERE sheet = 'boiler' AND plant_id IS NOT NULL AND boiler_id IS NOT NULL AND report_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plant_id, boiler_id, report_year ORDER BY row_id DESC) = 1
)
SELECT plant_id, boiler_id, report_year, coalesce(tidy(control_1), fitted[1]) AS control_1,
    coalesce(tidy(control_2), fitted[2]) AS control_2, fitted[3] AS control_3
FROM latest
