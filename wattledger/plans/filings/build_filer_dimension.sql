WITH base AS (
    SELECT filer_id, trimmed(row_text) AS old_name, mapped_utility_id AS utility_id
    FROM convert_legacy_archives
    WHERE schedule = 'respondent'
    QUALIFY row_number() OVER (PARTITION BY filer_id ORDER BY report_year DESC, row_id DESC) = 1
), updates AS (
    SELECT filer_id, value AS new_name
    FROM extract_filing_facts
    WHERE concept = 'filer_name' AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filer_id ORDER BY report_year DESC, value DESC) = 1
)
SELECT filer_id, coalesce(new_name, old_name, 'Missing Respondent ' || filer_id) AS filer_name,
    CASE WHEN new_name IS NOT NULL THEN 'xml' WHEN old_name IS NOT NULL THEN 'legacy'
        ELSE 'placeholder' END AS name_source,
    utility_id
FROM (SELECT filer_id FROM convert_legacy_archives UNION SELECT filer_id FROM extract_filing_facts)
LEFT JOIN base USING (filer_id)
LEFT JOIN updates USING (filer_id)
