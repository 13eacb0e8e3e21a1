SELECT plant_id, generator_id, report_date, net_mwh
FROM sheet_months
WHERE sheet = 'generator' AND generator_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, report_date ORDER BY net_mwh IS NULL, row_id DESC) = 1
