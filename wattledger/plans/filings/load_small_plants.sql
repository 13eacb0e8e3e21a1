WITH lines AS (
    SELECT *, nullif(regexp_extract(line_text, '\(([a-z0-9])\)', 1), '') AS marker,
        nullif(regexp_extract(line_text, '\d{3,}'), '') AS digits,
        CASE WHEN NOT contains(line_text, 'page') AND (digits::DOUBLE NOT BETWEEN 1900 AND 2050
            OR regexp_matches(line_text, 'no\.|license|project')) THEN digits END AS own_licence,
        arg_max(line_text, page_position) FILTER (WHERE row_type = 'header')
            OVER (PARTITION BY filer_id, report_year ORDER BY page_position) AS header
    FROM label_small_plant_rows
), footnotes AS (
    SELECT filer_id, report_year, marker, string_agg(line_text, ', ' ORDER BY page_position) AS notes,
        arg_min(own_licence, page_position) FILTER (WHERE own_licence IS NOT NULL) AS noted_licence
    FROM lines
    WHERE row_type = 'note'
    GROUP BY ALL
)
SELECT record_id, filer_id, report_year, line_text AS plant_name, header,
    coalesce(nullif(own.clean_value, 'other'), nullif(above.clean_value, 'other'),
        CASE WHEN contains(line_text, 'hydro') THEN 'hydro' END) AS fuel_kind,
    notes, coalesce(noted_licence, own_licence) AS licence, capacity_mw, net_kwh / 1000 AS net_mwh
FROM lines
JOIN convert_legacy_archives r USING (record_id, filer_id, report_year)
LEFT JOIN footnotes USING (filer_id, report_year, marker)
LEFT JOIN code_rules own ON own.rule_set = 'fuel_kind' AND own.raw_value = folded(r.fuel_kind)
LEFT JOIN code_rules above ON above.rule_set = 'fuel_kind' AND above.raw_value = header
WHERE row_type = 'plant' AND line_text != ''
