WITH hosted AS (
    SELECT source,
        regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS from_host,
        regexp_extract(link, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS to_host
    FROM stored_markers WHERE tag = 'a' AND data_origin <> 'wide-2023b'
)
SELECT from_host, to_host, count(*) AS links, count(DISTINCT source) AS pages
FROM hosted WHERE from_host <> '' AND to_host <> '' AND from_host <> to_host GROUP BY from_host, to_host
