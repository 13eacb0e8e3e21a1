WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
), letters AS (
    -- Five hexadecimal digits make four letters of base 32.
    SELECT *, (('0x' || substring(digits, place // 4 * 5 + 1, 5))::BIGINT >> (15 - place % 4 * 5)) & 31 AS letter
    FROM (SELECT *, unnest(range(32)) AS place FROM payloads)
)
SELECT page_id, payload_bytes,
    string_agg(substring('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', letter + 1, 1), '' ORDER BY place) AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM letters
GROUP BY page_id, payload_bytes, response
