WITH phrases AS (
    SELECT link AS url, trim(regexp_replace(lower(extras), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS phrase,
        count(DISTINCT source) AS pages
    FROM stored_markers WHERE tag = 'a' AND link <> '' AND link <> source GROUP BY ALL
), uses AS (
    SELECT url, pages, unnest(regexp_extract_all(phrase, '[\p{L}\p{Nd}]+')) AS word FROM phrases
), counts AS (
    SELECT url, word, sum(pages)::DOUBLE AS f, count(*) OVER (PARTITION BY word) AS holders FROM uses GROUP BY url, word
), lengths AS (
    SELECT url, sum(f) AS length, count(*) OVER () AS urls, avg(sum(f)) OVER () AS mean_length FROM counts GROUP BY url
), asked AS (
    SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{Nd}]+')) AS word
    FROM unnest(['Home', 'read on', 'more details, more', 'Vorlapedo', 'news.obratel.co.example', 'qqq']) AS s(search)
), scores AS (
    SELECT search, url,
        sum(ln(1 + (urls - holders + 0.5) / (holders + 0.5)) * 2.2 * f
            / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM asked JOIN counts USING (word) JOIN lengths USING (url) GROUP BY ALL
)
SELECT search, (row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, url))::INTEGER AS rank, url, score
FROM scores QUALIFY rank <= 10
