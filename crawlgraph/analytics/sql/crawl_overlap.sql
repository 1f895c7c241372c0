WITH visited AS (
    SELECT DISTINCT data_origin, source FROM stored_markers WHERE link = ''
), crawls AS (
    SELECT data_origin, count(*) AS urls FROM visited GROUP BY data_origin
), shared AS (
    SELECT a.data_origin AS origin_a, b.data_origin AS origin_b, count(*) AS urls
    FROM visited a JOIN visited b USING (source) GROUP BY ALL
)
SELECT a.data_origin AS origin_a, b.data_origin AS origin_b, a.urls AS urls_a, b.urls AS urls_b,
    coalesce(s.urls, 0) AS shared_urls, shared_urls / (urls_a + urls_b - shared_urls) AS jaccard
FROM crawls a JOIN crawls b ON a.data_origin < b.data_origin
LEFT JOIN shared s ON s.origin_a = a.data_origin AND s.origin_b = b.data_origin
