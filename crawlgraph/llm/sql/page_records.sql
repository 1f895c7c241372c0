WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS largest_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', largest_id, NULL) AS refers_to
FROM payloads
