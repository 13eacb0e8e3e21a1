WITH records AS (
    SELECT *, texts['row_text'] AS row_text, texts['purchase_type'] AS kind, texts['tariff'] AS rate
    FROM detail_cells WHERE schedule = 'purchased_power'
)
SELECT record_id, era, filer_id, report_year, folded(row_text) AS seller_name, clean_value AS purchase_type,
    label AS purchase_label, trimmed(rate) AS tariff, figures['billing_mw'] AS billing_mw,
    figures['purchased_mwh'] AS purchased_mwh, figures['received_mwh'] AS received_mwh,
    figures['delivered_mwh'] AS delivered_mwh, figures['demand_charges'] AS demand_charges,
    figures['energy_charges'] AS energy_charges, figures['other_charges'] AS other_charges,
    figures['settlement'] AS settlement
FROM records LEFT JOIN detail_rules ON rule_set = 'purchase_type' AND raw_value = as_code(kind)
WHERE billing_mw != 0 OR purchased_mwh != 0 OR received_mwh != 0 OR delivered_mwh != 0 OR demand_charges != 0
    OR energy_charges != 0 OR other_charges != 0 OR settlement != 0
