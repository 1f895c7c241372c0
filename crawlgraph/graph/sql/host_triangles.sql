WITH hosted AS (
    SELECT *,
        regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS from_host,
        regexp_extract(link, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS to_host
    FROM stored_markers
), cross_links AS (
    SELECT * FROM hosted WHERE tag = 'a' AND from_host <> '' AND to_host <> '' AND from_host <> to_host
), edges AS (
    SELECT DISTINCT from_host AS a, to_host AS b FROM cross_links
), ties AS (
    SELECT a, b, count(*) AS ways FROM (SELECT a, b FROM edges UNION ALL SELECT b, a FROM edges) GROUP BY a, b
), closed AS (
    SELECT x.a, count(*) AS pairs
    FROM ties x JOIN ties y ON y.a = x.a AND x.b < y.b JOIN ties z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT a AS host, count(*) AS neighbours, count(*) FILTER (ways = 2) AS mutual, coalesce(pairs, 0) AS triangles,
    2 * triangles / greatest(neighbours * (neighbours - 1), 1) AS clustering
FROM ties LEFT JOIN closed USING (a) GROUP BY a, pairs
