WITH edges AS (
    SELECT DISTINCT source, link FROM stored_markers WHERE tag = 'a' AND link <> '' AND link <> source
), vertices AS (
    SELECT source AS url FROM stored_markers UNION SELECT link FROM edges
), numbered AS (
    SELECT row_number() OVER (ORDER BY url) - 1 AS vertex_id, url FROM vertices
), lists AS (
    SELECT source, list(vertex_id ORDER BY vertex_id) AS ids FROM edges JOIN numbered ON url = link GROUP BY source
)
SELECT vertex_id, url, coalesce(ids, []) AS successors, (SELECT count(*) FROM edges WHERE link = url) AS in_degree
FROM numbered LEFT JOIN lists ON source = url
