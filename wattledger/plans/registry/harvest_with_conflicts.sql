WITH cells AS (
    SELECT table_name, plant_id, report_year, unnest(['utility_id', 'plant_name', 'state']) AS field_name,
        unnest([utility_id::VARCHAR, plant_name, state]) AS choice
    FROM plant_mentions
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY plant_id, report_year, field_name, choice) AS votes
    FROM cells WHERE choice IS NOT NULL
), judged AS (
    SELECT plant_id, report_year, field_name, count(*) AS reports, arg_max(choice, votes) AS leader,
        CASE WHEN field_name = 'utility_id' AND count(DISTINCT choice) > 1 THEN 'not_unique'
            WHEN field_name = 'plant_name' AND histogram(votes)[max(votes)] > max(votes) THEN 'tied'
            WHEN field_name = 'state' AND 10 * max(votes) < 7 * count(*) THEN 'no_majority' END AS error,
        array_to_string(list_sort(list(DISTINCT table_name || '=' || choice)), '|') AS said
    FROM counted
    GROUP BY plant_id, report_year, field_name
)
SELECT plant_id, report_year, field_name, CASE WHEN error IS NULL THEN leader END AS resolved_value, reports, error,
    CASE WHEN error IS NOT NULL THEN said END AS conflict
FROM judged
