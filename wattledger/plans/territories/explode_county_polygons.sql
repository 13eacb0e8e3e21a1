WITH rings AS (
    SELECT county_fips, polygon_no, ring_no, abs(sum(x0 * y1 - x1 * y0)) / 2 AS enclosed FROM county_edges GROUP BY ALL
), polygons AS (
    SELECT county_fips, polygon_no::INT AS polygon_no,
        sum(CASE WHEN ring_no = 1 THEN enclosed ELSE -enclosed END) AS area
    FROM rings
    GROUP BY 1, 2
)
SELECT county_fips, polygon_no, (len(geometry[polygon_no]) - 1)::INT AS holes, area,
    population * area / sum(area) OVER county AS population
FROM polygons JOIN county_shapes USING (county_fips)
WINDOW county AS (PARTITION BY county_fips)
QUALIFY min(area) OVER county >= 1e-9 AND count(*) OVER county = len(geometry)
