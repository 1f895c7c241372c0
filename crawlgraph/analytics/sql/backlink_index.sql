WITH RECURSIVE latest AS (
    SELECT source, date, tag, extras FROM stored_markers WHERE link = ''
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY date DESC, tag, extras) = 1
), redirects AS (
    SELECT source, extras AS target FROM latest
    WHERE tag IN ('301', '302', '303', '307', '308') AND extras <> '' AND extras <> source
), walks AS (
    SELECT source, target, [source] AS passed FROM redirects
    UNION ALL
    SELECT w.source, r.target, list_append(w.passed, r.source)
    FROM walks w JOIN redirects r ON r.source = w.target
    WHERE NOT list_contains(w.passed, r.source)
), ends AS (
    SELECT source, target AS final_url, len(passed)::INTEGER AS hops
    FROM walks WHERE target NOT IN (SELECT source FROM redirects)
)
SELECT coalesce(final_url, link) AS target, m.source, min(date) AS first_seen, max(date) AS last_seen,
    count(DISTINCT date) AS sightings, bool_or(link = coalesce(final_url, link)) AS direct
FROM stored_markers m LEFT JOIN ends ON ends.source = m.link
WHERE tag = 'a' AND link <> '' AND coalesce(final_url, link) <> m.source GROUP BY 1, 2
