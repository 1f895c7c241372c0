WITH phrases AS (
    SELECT link, trim(regexp_replace(lower(extras), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS phrase,
        count(DISTINCT source) AS pages
    FROM stored_markers WHERE tag = 'a' AND link <> '' AND link <> source GROUP BY ALL
)
SELECT *, pages / sum(pages) OVER (PARTITION BY link) AS share,
    row_number() OVER (PARTITION BY link ORDER BY pages DESC, phrase) AS rank
FROM phrases WHERE phrase <> ''
