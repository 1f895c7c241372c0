WITH hosted AS (
    SELECT *, year(make_timestamp(date * 1000000))::INTEGER AS year,
        regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS from_host,
        regexp_extract(link, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS to_host
    FROM stored_markers
), cross_links AS (
    SELECT * FROM hosted WHERE tag = 'a' AND from_host <> '' AND to_host <> '' AND from_host <> to_host
), targets AS (
    SELECT year, link, count(DISTINCT from_host) AS referring_hosts, count(DISTINCT source) AS referring_pages
    FROM cross_links GROUP BY year, link
)
SELECT year,
    row_number() OVER (PARTITION BY year ORDER BY referring_hosts DESC, referring_pages DESC, link)::INTEGER AS rank,
    link, referring_hosts, referring_pages
FROM targets QUALIFY rank <= 100
