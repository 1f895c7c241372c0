WITH hosted AS (
    SELECT *,
        regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS from_host,
        regexp_extract(link, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS to_host
    FROM stored_markers
), cross_links AS (
    SELECT * FROM hosted WHERE tag = 'a' AND from_host <> '' AND to_host <> '' AND from_host <> to_host
), cited AS (
    SELECT DISTINCT source, date, to_host FROM cross_links
), pairs AS (
    SELECT a.to_host AS host, b.to_host AS related_host, count(DISTINCT source) AS cociting_pages
    FROM cited a JOIN cited b USING (source, date) WHERE a.to_host <> b.to_host GROUP BY ALL
)
SELECT host, row_number() OVER (PARTITION BY host ORDER BY cociting_pages DESC, related_host)::INTEGER AS rank,
    related_host, cociting_pages
FROM pairs WHERE cociting_pages >= 2 QUALIFY rank <= 10
