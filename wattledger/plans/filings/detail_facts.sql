-- Patterns stand in for an XML parser, so this holds only for filings laid out like the sample ones.
WITH latest AS (
    SELECT * FROM detail_filings
    WHERE filer_id IS NOT NULL AND report_year IS NOT NULL AND regexp_matches(content, '</xbrl>\s*$')
    QUALIFY row_number() OVER (PARTITION BY filer_id, report_year ORDER BY published_at DESC, file_id DESC) = 1
), contexts AS (
    SELECT file_id, regexp_extract(body, 'id="([^"]*)"', 1) AS context_id,
        try_cast(regexp_extract(body, '<startDate>(\d{4}-\d\d-\d\d)<', 1) AS DATE) AS start_date,
        try_cast(regexp_extract(body, '<(?:endDate|instant)>(\d{4}-\d\d-\d\d)<', 1) AS DATE) AS end_date,
        array_to_string(regexp_extract_all(body, '<member axis="([^"]*)">', 1), '+') AS axes,
        regexp_extract_all(body, '<member [^>]*>([^<]*)<', 1)[1] AS member
    FROM (SELECT file_id, unnest(regexp_extract_all(content, '(?s)<context .*?</context>')) AS body FROM latest)
), facts AS (
    SELECT filer_id, report_year, file_id, regexp_extract(body, '^<(?:\w+:)?(\w+)', 1) AS concept,
        regexp_extract(body, 'contextRef="([^"]*)"', 1) AS context_id,
        replace(replace(replace(regexp_extract(body, '>([^<]*)', 1), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')
            AS written
    FROM (SELECT *, unnest(regexp_extract_all(content, '<[\w:]+ contextRef="[^"]*"[^>]*>[^<]*')) AS body FROM latest)
)
SELECT filer_id, report_year, concept, start_date, end_date, coalesce(axes, '') AS axes, member,
    trimmed(written) AS cell, try_cast(regexp_extract(regexp_replace(written, '^[\s\v*]*\.[\s\v*]*$', '0'),
        '[+-]?(\d+\.?\d*|\.\d+)') AS DOUBLE) AS figure,
    end_date = make_date(report_year, 12, 31)
        AND coalesce(start_date = make_date(report_year, 1, 1), true) AS closes_year
FROM facts JOIN contexts USING (file_id, context_id)
