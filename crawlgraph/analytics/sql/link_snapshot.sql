WITH latest AS (
    SELECT source, date, tag, extras FROM stored_markers WHERE link = '' AND date <= 1656633600
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY date DESC, tag, extras) = 1
)
SELECT DISTINCT m.source, m.link, m.tag, m.date AS as_of, target.tag AS target_status
FROM stored_markers m JOIN latest page ON page.source = m.source AND page.date = m.date AND page.tag = '200'
LEFT JOIN latest target ON target.source = m.link
WHERE m.link <> ''
