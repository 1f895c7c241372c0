WITH steps AS (
    SELECT source, link AS target, date FROM stored_markers WHERE tag IN ('a', 'area') AND link <> ''
    UNION ALL
    SELECT source, extras, date FROM stored_markers
    WHERE link = '' AND tag IN ('301', '302', '303', '307', '308') AND extras <> ''
), waiting AS (
    SELECT target AS url, regexp_extract(target, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS host,
        count(DISTINCT source) AS referrers, min(date) AS first_seen
    FROM steps WHERE target NOT IN (SELECT source FROM stored_markers WHERE link = '') GROUP BY target
)
SELECT *, row_number() OVER (PARTITION BY host ORDER BY referrers DESC, first_seen, url) AS queue_position
FROM waiting WHERE host <> ''
