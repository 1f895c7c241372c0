WITH urls AS (
    SELECT url, split_part(url, '?', 1) AS stem, url[strpos(url, '?') + 1:] AS query,
        url IN (SELECT source FROM stored_markers WHERE link = '') AS fetched
    FROM (SELECT source AS url FROM stored_markers UNION SELECT link FROM stored_markers)
    WHERE starts_with(url, 'http://') AND contains(url, '?')
), stems AS (
    SELECT stem, count(*) AS urls, count(*) FILTER (fetched) AS fetched_urls FROM urls GROUP BY stem
), parameters AS (
    SELECT stem, split_part(pair, '=', 1) AS top_parameter,
        count(DISTINCT CASE WHEN contains(pair, '=') THEN pair[strpos(pair, '=') + 1:] ELSE '' END) AS top_values
    FROM (SELECT stem, unnest(string_split(query, '&')) AS pair FROM urls) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY stem ORDER BY top_values DESC, top_parameter) = 1
)
SELECT * FROM stems JOIN parameters USING (stem) WHERE stems.urls >= 20
