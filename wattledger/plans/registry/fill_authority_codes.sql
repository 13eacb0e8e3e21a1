WITH latest AS (
    SELECT * FROM load_plants QUALIFY row_number() OVER (PARTITION BY plant_id, report_year ORDER BY row_id DESC) = 1
), names AS (
    SELECT authority_name, min(authority_code) AS named FROM latest GROUP BY 1 HAVING count(DISTINCT authority_code) = 1
), coded AS (
    SELECT plant_id, report_year, authority_code AS own, coalesce(authority_code, named) AS known
    FROM latest LEFT JOIN names USING (authority_name)
), histories AS (
    SELECT c.*, arg_min(o.known, o.report_year) FILTER (WHERE o.report_year > c.report_year) AS later,
        list(o.known ORDER BY o.report_year) AS codes
    FROM coded c LEFT JOIN coded o ON o.plant_id = c.plant_id AND o.known IS NOT NULL
    GROUP BY ALL
), ruled AS (
    SELECT *, CASE
        WHEN own IS NOT NULL THEN 'reported'
        WHEN known IS NOT NULL THEN 'name'
        WHEN 10 * len(list_filter(codes, lambda x: x = later)) > 7 * len(codes) THEN 'dominant'
        WHEN codes[1] = later AND codes[2] = later THEN 'held' END AS fill_rule
    FROM histories
)
SELECT plant_id, report_year, CASE WHEN fill_rule IS NOT NULL THEN coalesce(known, later) END AS authority_code,
    fill_rule
FROM ruled
