WITH edges AS (
    SELECT DISTINCT source, link FROM stored_markers WHERE tag = 'a' AND link <> '' AND link <> source
), vertices AS (
    SELECT source AS url FROM stored_markers UNION SELECT link FROM edges
), degrees AS (
    SELECT 'in' AS direction, count(link) AS degree FROM vertices LEFT JOIN edges ON link = url GROUP BY url
    UNION ALL
    SELECT 'out', count(link) FROM vertices LEFT JOIN edges ON source = url GROUP BY url
)
SELECT direction, degree, count(*) AS pages,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM vertices) AS tail_share
FROM degrees GROUP BY direction, degree
