WITH hosted AS (
    SELECT *, year(make_timestamp(date * 1000000))::INTEGER AS year,
        regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS from_host,
        regexp_extract(link, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS to_host
    FROM stored_markers
), years AS (
    SELECT year, count(DISTINCT from_host) AS crawled FROM hosted WHERE from_host <> '' GROUP BY year
)
SELECT year, to_host AS script_host, count(DISTINCT from_host) AS hosts, count(DISTINCT source) AS pages,
    count(DISTINCT link) AS scripts, hosts / crawled AS reach
FROM hosted JOIN years USING (year)
WHERE tag = 'script' AND from_host <> '' AND to_host <> '' AND from_host <> to_host GROUP BY year, to_host, crawled
