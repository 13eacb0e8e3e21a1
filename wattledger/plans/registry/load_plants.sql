WITH plants AS (
    SELECT *,
        regexp_replace(regexp_replace(zip_code, '[\s\v]', '', 'g'), '\.\d*', '', 'g') AS digits,
        trimmed(phone_area) || '-' || trimmed(phone_mid) || '-' || trimmed(phone_last) AS joined_phone
    FROM plant_filings
    WHERE plant_id IS NOT NULL
), regions AS (
    SELECT row_id, string_agg(DISTINCT clean_value, '_' ORDER BY clean_value) AS regions
    FROM (SELECT row_id, unnest(regexp_extract_all(upper(region_codes), '[A-Z]+')) AS spelling FROM plants)
    JOIN code_rules ON rule_set = 'region' AND raw_value = spelling
    GROUP BY row_id
)
SELECT row_id, plant_id, report_year, trimmed(plant_name) AS plant_name, utility_id,
    trimmed(utility_name) AS utility_name, trimmed(city) AS city, as_code(p.state) AS state,
    CASE WHEN regexp_full_match(digits, '\d{1,5}') AND ltrim(digits, '0') != ''
        THEN lpad(digits, 5, '0') END AS zip_code,
    finite(latitude) AS latitude, finite(longitude) AS longitude,
    CASE WHEN regexp_full_match(joined_phone, '\d{3}-\d{3}-\d{4}') THEN joined_phone END AS phone,
    CASE as_code(has_storage) WHEN 'Y' THEN true WHEN 'N' THEN false WHEN 'X' THEN false END AS has_storage,
    coalesce(regions.regions, 'UNK') AS regions,
    CASE WHEN raw_value IS NULL THEN as_code(p.authority_code) ELSE clean_value END AS authority_code,
    trimmed(authority_name) AS authority_name
FROM plants p
LEFT JOIN regions USING (row_id)
LEFT JOIN code_rules ON rule_set = 'authority_fix' AND raw_value = as_code(p.state) || '|' || as_code(p.authority_code)
