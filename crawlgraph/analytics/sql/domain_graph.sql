WITH hosted AS (
    SELECT *,
        regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS from_host,
        regexp_extract(link, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS to_host
    FROM stored_markers
), cross_links AS (
    SELECT * FROM hosted WHERE tag = 'a' AND from_host <> '' AND to_host <> '' AND from_host <> to_host
), hosts AS (
    SELECT host, string_split(host, '.') AS labels
    FROM (SELECT from_host AS host FROM cross_links UNION SELECT to_host FROM cross_links)
), rules AS (
    SELECT starts_with(suffix, '!') AS is_exception, len(string_split(suffix, '.')) AS size,
        '(^|\.)' || replace(regexp_escape(regexp_replace(suffix, '^!', '')), '\*', '[^.]*') || '$' AS pattern
    FROM suffix_rules
), suffixes AS (
    SELECT host, labels, coalesce(max(size) FILTER (is_exception) - 1, max(size), 1) AS size
    FROM hosts LEFT JOIN rules ON regexp_matches(host, pattern) GROUP BY host, labels
), domains AS (
    SELECT host, CASE
        WHEN len(labels) <= size OR starts_with(host, '[') OR regexp_full_match(host, '[0-9.]*') THEN host
        ELSE array_to_string(labels[len(labels) - size:], '.') END AS domain
    FROM suffixes
)
SELECT f.domain AS from_domain, t.domain AS to_domain, count(*) AS links,
    count(DISTINCT (from_host, to_host)) AS host_pairs, min(date) AS first_date, max(date) AS last_date
FROM cross_links JOIN domains f ON f.host = from_host JOIN domains t ON t.host = to_host
WHERE f.domain <> t.domain GROUP BY f.domain, t.domain
