WITH latest AS (
    SELECT source, date, tag, extras FROM stored_markers WHERE link = ''
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY date DESC, tag, extras) = 1
), pairs AS (
    SELECT link, min(date) AS first_date FROM stored_markers WHERE tag = 'a' AND link <> '' GROUP BY source, link
), fates AS (
    SELECT year(make_timestamp(first_date * 1000000))::INTEGER AS cohort, CASE
        WHEN tag IS NULL THEN 'unchecked' WHEN tag = '200' THEN 'alive'
        WHEN tag IN ('301', '302', '303', '307', '308') THEN 'moved'
        WHEN tag IN ('404', '410') THEN 'dead' ELSE 'unclear' END AS fate
    FROM pairs LEFT JOIN latest ON source = link AND date >= first_date
)
SELECT cohort, count(*) AS links, count(*) FILTER (fate = 'alive') AS alive, count(*) FILTER (fate = 'moved') AS moved,
    count(*) FILTER (fate = 'dead') AS dead, count(*) FILTER (fate = 'unclear') AS unclear,
    count(*) FILTER (fate = 'unchecked') AS unchecked, dead / nullif(links - unchecked, 0) AS rot_rate
FROM fates GROUP BY cohort
