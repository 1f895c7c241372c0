WITH hosted AS (
    SELECT *,
        regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS from_host,
        regexp_extract(link, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS to_host
    FROM stored_markers
), cross_links AS (
    SELECT * FROM hosted WHERE tag = 'a' AND from_host <> '' AND to_host <> '' AND from_host <> to_host
)
SELECT from_host, to_host, count(*) AS links, count(DISTINCT source) AS pages,
    min(date) AS first_date, max(date) AS last_date
FROM cross_links GROUP BY from_host, to_host
