WITH numbered AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
), worded AS (
    SELECT doc_id, place, regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g') AS content FROM numbered WHERE content != ''
), runs AS (
    SELECT doc_id, place AS first_place, place AS last_place, content AS run FROM worded
    UNION ALL
    SELECT doc_id, place, lead(place) OVER onward, content || chr(10) || lead(content) OVER onward
    FROM worded WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    UNION ALL
    SELECT doc_id, place AS first_place, lead(place, 2) OVER down AS last_place,
        content || chr(10) || lead(content) OVER down || chr(10) || lead(content, 2) OVER down AS run
    FROM worded WINDOW down AS (PARTITION BY doc_id ORDER BY place)
), counting AS (
    SELECT runs.* FROM runs JOIN (SELECT doc_id, count(*) AS all_lines FROM worded GROUP BY doc_id) USING (doc_id)
    WHERE len(regexp_split_to_array(run, '[\s\v]+')) >= 3 OR len(string_split(run, chr(10))) = all_lines
), later AS (
    SELECT * FROM counting QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_place) > 1
), deleted AS (
    SELECT DISTINCT doc_id, unnest(range(first_place, last_place + 1)) AS place, true AS gone FROM later
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed_lines,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), left(any_value(documents.text), 0)) AS text
FROM documents LEFT JOIN numbered USING (doc_id) LEFT JOIN deleted USING (doc_id, place)
GROUP BY doc_id
