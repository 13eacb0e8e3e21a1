WITH coded AS (
    SELECT * REPLACE (coalesce(as_code(state), 'UNK') AS state,
        coalesce(as_code(authority_code), 'UNK') AS authority_code)
    FROM utility_surveys
    WHERE sheet = 'sales' AND utility_id NOT IN (88888, 99999)
), earliest AS (
    SELECT * FROM coded QUALIFY row_id = min(row_id) OVER (PARTITION BY utility_id, state, report_year, authority_code)
), classes AS (
    SELECT *, unnest(['residential', 'commercial', 'industrial']) AS customer_class,
        unnest([residential_revenue_k, commercial_revenue_k, industrial_revenue_k]) AS revenue,
        unnest([residential_mwh, commercial_mwh, industrial_mwh]) AS sold,
        unnest([residential_customers, commercial_customers, industrial_customers]) AS served
    FROM earliest
)
SELECT utility_id, state, report_year, authority_code, customer_class,
    CASE as_code(observed) WHEN 'O' THEN true WHEN 'I' THEN false END AS is_observed,
    as_number(revenue) * 1000 AS revenue_usd, as_number(sold) AS sales_mwh, as_number(served) AS customers
FROM classes
