-- Patterns stand in for an XML parser, so this holds only for filings laid out like the sample ones.
WITH latest AS (
    SELECT * FROM source_files
    WHERE kind = 'filing' AND filer_id IS NOT NULL AND report_year IS NOT NULL
        AND regexp_matches(content, '</xbrl>\s*$')
    QUALIFY row_number() OVER (PARTITION BY filer_id, report_year ORDER BY published_at DESC, file_id DESC) = 1
), contexts AS (
    SELECT file_id, regexp_extract(body, 'id="([^"]*)"', 1) AS context_id,
        try_cast(regexp_extract(body, '<startDate>(\d{4}-\d\d-\d\d)<', 1) AS DATE) AS start_date,
        try_cast(regexp_extract(body, '<(?:endDate|instant)>(\d{4}-\d\d-\d\d)<', 1) AS DATE) AS end_date,
        regexp_extract_all(body, '<member axis="([^"]*)">', 1) AS axes,
        regexp_extract_all(replace(body, '&amp;', '&'), '<member [^>]*>([^<]*)<', 1) AS members
    FROM (SELECT file_id, unnest(regexp_extract_all(content, '(?s)<context .*?</context>')) AS body FROM latest)
), facts AS (
    SELECT filer_id, report_year, file_id, regexp_extract(body, '^<(?:\w+:)?(\w+)', 1) AS concept,
        regexp_extract(body, 'contextRef="([^"]*)"', 1) AS context_id,
        replace(replace(replace(regexp_extract(body, '>([^<]*)', 1), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')
            AS written
    FROM (SELECT *, unnest(regexp_extract_all(content, '<[\w:]+ contextRef="[^"]*"[^>]*>[^<]*')) AS body FROM latest)
)
SELECT DISTINCT filer_id, report_year, file_id, concept, start_date, end_date,
    members[list_position(axes, 'plant')] AS plant_axis, members[list_position(axes, 'fuel')] AS fuel_axis,
    members[list_position(axes, 'residential_rate')] AS residential_rate,
    members[list_position(axes, 'commercial_rate')] AS commercial_rate,
    members[list_position(axes, 'industrial_rate')] AS industrial_rate, trimmed(written) AS value
FROM facts JOIN contexts USING (file_id, context_id)
