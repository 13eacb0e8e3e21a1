WITH receipts AS (
    SELECT *, regexp_extract(trimmed(contract_expiry), '^(0?[1-9]|1[0-2])(\d\d)(?:\.0)?$', ['mm', 'yy']) AS expiry,
        regexp_replace(mine_name, '[^A-Za-z0-9 -]', '', 'g') AS plain_name,
        regexp_extract(trimmed(mine_county), '^(\d{1,3})(?:\.0)?$', 1) AS county_digits
    FROM fuel_receipts
    WHERE plant_id IS NOT NULL AND report_month BETWEEN 1 AND 12
)
SELECT row_id, plant_id, make_date(report_year, report_month, 1) AS report_date, clean_value AS energy_source,
    label AS fuel_type, as_code(contract_type) AS contract_type,
    make_date(2000 + try_cast(expiry.yy AS INT), try_cast(expiry.mm AS INT), 1) AS contract_end,
    tidy(supplier_name) AS supplier_name, finite(fuel_units) AS fuel_units, finite(mmbtu_per_unit) AS mmbtu_per_unit,
    finite(sulfur_pct) AS sulfur_pct, finite(ash_pct) AS ash_pct,
    CASE WHEN finite(mercury_ppm) < 7 THEN mercury_ppm END AS mercury_ppm,
    as_number(cost_cents) / 100 AS cost_per_mmbtu,
    tidy(plain_name) AS mine_name, as_code(mine_state) AS mine_state, as_code(mine_type) AS mine_type,
    nullif(lpad(county_digits, 3, '0'), '000') AS mine_county, mine_number
FROM receipts r
LEFT JOIN code_rules ON rule_set = 'energy_source' AND raw_value = as_code(r.energy_source)
