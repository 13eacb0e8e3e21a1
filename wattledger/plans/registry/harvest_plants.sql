WITH coordinates AS (
    SELECT plant_id, unnest(['latitude', 'longitude']) AS axis, unnest([latitude, longitude]) AS degrees
    FROM load_plants
), tenths AS (
    SELECT *, try_cast(degrees::VARCHAR AS DECIMAL(30, 20)) * 10 AS tenths FROM coordinates
), votes AS (
    SELECT plant_id, unnest(['plant_name', 'state']) AS attribute, unnest([plant_name, state]) AS choice
    FROM plant_mentions
    UNION ALL SELECT plant_id, unnest(['city', 'zip_code']), unnest([city, zip_code]) FROM load_plants
    UNION ALL SELECT plant_id, axis, degrees::VARCHAR FROM coordinates
    UNION ALL SELECT plant_id, axis || '_rounded',
        (CASE WHEN abs(tenths) % 2 = 0.5 THEN trunc(tenths) ELSE round(tenths) END::DOUBLE / 10)::VARCHAR FROM tenths
), winners AS (
    SELECT plant_id, attribute, choice FROM votes WHERE choice IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY plant_id, attribute ORDER BY count(*) DESC, choice) = 1
        AND (attribute = 'plant_name' OR 10 * count(*) > 7 * sum(count(*)) OVER (PARTITION BY plant_id, attribute))
), outcomes AS (
    SELECT plant_id, map(list(attribute), list(choice)) AS won FROM winners GROUP BY 1
)
SELECT plant_id, won['plant_name'] AS plant_name, won['state'] AS state, won['city'] AS city,
    won['zip_code'] AS zip_code,
    coalesce(won['latitude'], won['latitude_rounded'])::DOUBLE AS latitude,
    coalesce(won['longitude'], won['longitude_rounded'])::DOUBLE AS longitude
FROM (SELECT DISTINCT plant_id FROM plant_mentions WHERE plant_id != 99999)
LEFT JOIN outcomes USING (plant_id)
