SELECT plant_id, generator_id, row_id, report_year, data_maturity, published_at, utility_id, status, capacity_mw
FROM generator_reports
QUALIFY row_number() OVER (
    PARTITION BY plant_id, generator_id ORDER BY report_year DESC, maturity, published_at DESC, row_id DESC) = 1
