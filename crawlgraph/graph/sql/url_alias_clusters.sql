WITH RECURSIVE latest AS (
    SELECT source, date, tag, extras FROM stored_markers WHERE link = ''
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY date DESC, tag, extras) = 1
), aliases AS (
    SELECT source AS a, extras AS b FROM latest WHERE tag IN ('301', '308') AND extras <> ''
    UNION
    SELECT source, link FROM stored_markers m JOIN latest USING (source, date)
    WHERE latest.tag = '200' AND m.tag = 'link' AND link <> ''
        AND list_contains(string_split(translate(m.extras, 'CANOIL', 'canoil'), ' '), 'canonical')
), joined AS (
    SELECT a, b FROM aliases UNION SELECT b, a FROM aliases
), connected AS (
    SELECT a AS url, a AS member FROM joined
    UNION
    SELECT url, b FROM connected JOIN joined ON a = member
)
SELECT url, coalesce(min(member) FILTER (tag = '200'), min(member)) AS representative, count(*) AS cluster_size
FROM connected LEFT JOIN latest ON source = member GROUP BY url HAVING count(*) > 1
