WITH rings AS (
    SELECT plant_id, county_fips, polygon_no, ring_no
    FROM harvest_plants
    JOIN county_edges ON latitude >= least(y0, y1) AND latitude < greatest(y0, y1)
    WHERE longitude < x0 + (x1 - x0) * (latitude - y0) / (y1 - y0)
    GROUP BY ALL HAVING count(*) % 2 = 1
), located AS (
    SELECT plant_id, min(county_fips) AS county_fips
    FROM (SELECT plant_id, county_fips FROM rings GROUP BY plant_id, county_fips, polygon_no HAVING max(ring_no) = 1)
    GROUP BY plant_id
), zoned AS (
    SELECT plant_id, county_fips, coalesce(c.timezone, s.main_zone) AS timezone,
        CASE WHEN c.timezone IS NOT NULL THEN 'coordinates' WHEN s.main_zone IS NOT NULL THEN 'state' END AS zone_source
    FROM harvest_plants p
    LEFT JOIN located USING (plant_id)
    LEFT JOIN county_shapes c USING (county_fips)
    LEFT JOIN (SELECT state, min(state_timezone) AS main_zone FROM county_shapes GROUP BY 1) s ON s.state = p.state
), offsets AS (
    SELECT name AS timezone,
        date_diff('hour', TIMESTAMP '2011-01-01', timezone(name, TIMESTAMPTZ '2011-01-01 00:00:00+00'))::INT
            AS utc_offset
    FROM pg_timezone_names()
)
SELECT zoned.*, utc_offset FROM zoned LEFT JOIN offsets USING (timezone)
