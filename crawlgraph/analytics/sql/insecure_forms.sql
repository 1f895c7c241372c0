WITH hosted AS (
    SELECT *,
        regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS from_host,
        regexp_extract(link, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS to_host
    FROM stored_markers
), newest AS (
    SELECT source, max(date) AS date FROM stored_markers WHERE link = '' AND tag = '200' GROUP BY source
)
SELECT from_host AS host, link AS action, count(DISTINCT source) AS pages, max(date) AS last_seen,
    from_host <> to_host AS cross_host
FROM hosted JOIN newest USING (source, date)
WHERE tag = 'form' AND NOT secure AND translate(trim(extras, ' '), 'POST', 'post') = 'post'
    AND from_host <> '' AND to_host <> ''
GROUP BY from_host, link, to_host
