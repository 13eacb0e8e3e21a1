WITH polygons AS (
    SELECT county_fips, generate_subscripts(geometry, 1) AS polygon_no, unnest(geometry) AS rings
    FROM county_shapes
    WHERE NOT regexp_matches(geometry::VARCHAR, 'NULL|nan|inf')
), outlines AS (
    SELECT county_fips, polygon_no, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS points FROM polygons
), corners AS (
    SELECT county_fips, polygon_no, ring_no, unnest(points) AS here, unnest(points[2:] || points[1:1]) AS ahead
    FROM outlines
)
SELECT county_fips, polygon_no, ring_no, here.x AS x0, here.y AS y0, ahead.x AS x1, ahead.y AS y1 FROM corners
