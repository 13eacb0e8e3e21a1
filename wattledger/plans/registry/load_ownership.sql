WITH latest AS (
    SELECT *, finite(owned_share) / CASE WHEN report_year < 2012 THEN 100 ELSE 1 END AS fraction_owned
    FROM clean_links
    WHERE sheet = 'owner' AND plant_id IS NOT NULL AND generator_id IS NOT NULL
        AND report_year IS NOT NULL AND owner_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, report_year, owner_id ORDER BY row_id DESC) = 1
)
SELECT plant_id, generator_id, report_year, owner_id, trimmed(owner_name) AS owner_name, fraction_owned,
    CASE WHEN count(DISTINCT utility_id) OVER (PARTITION BY plant_id, generator_id, report_year) > 1 THEN NULL
        WHEN utility_id = owner_id AND fraction_owned = 1 THEN NULL ELSE utility_id END AS operator_id
FROM latest
