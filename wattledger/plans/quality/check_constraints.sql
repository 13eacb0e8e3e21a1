WITH counts AS (
    SELECT unnest([
        ('row_id', 'unique', count(row_id) - count(DISTINCT row_id)),
        ('plant_id', 'required', count(*) - count(plant_id)),
        ('supplier_name', 'required', count(*) - count(trimmed(supplier_name))),
        ('cost_cents', 'type', count(trimmed(cost_cents)) - count(as_number(cost_cents))),
        ('supplier_name', 'length', count(*) FILTER (WHERE length(trimmed(supplier_name)) > 24)),
        ('report_month', 'range', count(*) FILTER (WHERE report_month NOT BETWEEN 1 AND 12)),
        ('ash_pct', 'range', count(*) FILTER (WHERE finite(ash_pct) NOT BETWEEN 0 AND 100)),
        ('mercury_ppm', 'range', count(*) FILTER (WHERE finite(mercury_ppm) NOT BETWEEN 0 AND 0.25)),
        ('contract_expiry', 'pattern', count(*)
            FILTER (WHERE NOT regexp_full_match(trimmed(contract_expiry), '\d{3,4}'))),
        ('contract_type', 'enum', count(*) FILTER (WHERE trimmed(contract_type) NOT IN ('C', 'NC', 'S', 'T')))
    ]) AS finding
    FROM fuel_receipts
)
SELECT finding[1] AS column_name, finding[2] AS constraint_name, finding[3] AS violations, violations = 0 AS passed
FROM counts
