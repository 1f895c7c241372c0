WITH hosted AS (
    SELECT *,
        regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS from_host,
        regexp_extract(link, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS to_host
    FROM stored_markers
), newest AS (
    SELECT source, max(date) AS date FROM stored_markers WHERE link = '' AND tag = '200' GROUP BY source
), sizes AS (
    SELECT from_host, count(DISTINCT source) AS host_pages
    FROM hosted WHERE link = '' AND tag = '200' AND from_host <> '' GROUP BY from_host
)
SELECT from_host AS host, link, count(DISTINCT source) AS pages, host_pages, to_host <> from_host AS external
FROM hosted JOIN newest USING (source, date) JOIN sizes USING (from_host)
WHERE tag = 'a' AND link <> '' AND host_pages >= 5
GROUP BY from_host, link, to_host, host_pages HAVING 5 * pages >= 4 * host_pages
