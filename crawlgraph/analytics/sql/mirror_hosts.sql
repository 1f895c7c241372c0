WITH served AS (
    SELECT DISTINCT regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS host,
        regexp_replace(source, '^http://[^/?]*', '') AS path
    FROM stored_markers WHERE link = '' AND tag = '200'
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY host) AS size FROM served WHERE host <> '' QUALIFY size >= 5
)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS shared_paths, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.path = b.path AND a.host < b.host
GROUP BY a.host, b.host, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
