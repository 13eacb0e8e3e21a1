WITH cells AS (
    SELECT plant_id, unnest(['state', 'city', 'zip_code']) AS attribute, unnest([state, city, zip_code]) AS value
    FROM load_plants
), shares AS (
    SELECT *, count(*) AS votes, count(*) / sum(count(*)) OVER (PARTITION BY plant_id, attribute) AS share
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, share > 0.7 AS is_consistent FROM shares WHERE share < 1
