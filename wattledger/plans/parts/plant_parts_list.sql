WITH owned AS (
    SELECT * FROM plant_part_members JOIN scale_by_ownership USING (plant_id, generator_id, report_year)
    WHERE ownership_type = 'owned'
), whole AS (
    SELECT *, 'total' AS ownership_type
    FROM plant_part_members
    JOIN generator_measures USING (plant_id, generator_id, report_year)
    JOIN (SELECT DISTINCT part_id, owner_id FROM owned) USING (part_id)
), parts AS (
    SELECT part_id, owner_id, ownership_type, plant_id, report_year, part_level, sum(m.capacity_mw) AS capacity_mw,
        sum(capacity_eoy_mw) AS capacity_eoy_mw, sum(net_mwh) AS net_mwh, sum(fuel_mmbtu) AS fuel_mmbtu,
        sum(fuel_cost) AS fuel_cost,
        sum(m.heat_rate * m.capacity_mw) / nullif(sum(m.capacity_mw) FILTER (WHERE m.heat_rate IS NOT NULL), 0)
            AS heat_rate
    FROM (SELECT * FROM owned UNION ALL BY NAME SELECT * FROM whole) m
    GROUP BY 1, 2, 3, 4, 5, 6
), rated AS (
    SELECT *,
        capacity_mw / max(capacity_mw) FILTER (WHERE ownership_type = 'total')
            OVER (PARTITION BY part_id) AS fraction_owned,
        net_mwh / nullif(capacity_mw * 24 * dayofyear(make_date(report_year, 12, 31)), 0) AS factor
    FROM parts
)
SELECT part_id, owner_id, ownership_type, plant_id, report_year, part_level, fraction_owned, capacity_mw,
    capacity_eoy_mw,
    net_mwh, fuel_mmbtu, fuel_cost, heat_rate, CASE WHEN factor BETWEEN -0.5 AND 1.5 THEN factor END AS capacity_factor,
    coalesce(ownership_type = 'owned' AND abs(fraction_owned - 1) <= 1e-9, false) AS ownership_duplicate
FROM rated
