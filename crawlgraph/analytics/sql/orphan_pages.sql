WITH latest AS (
    SELECT source, date, tag, extras FROM stored_markers WHERE link = ''
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY date DESC, tag, extras) = 1
), live AS (
    SELECT source, date FROM latest WHERE tag = '200'
), referrals AS (
    SELECT source, date, link FROM stored_markers WHERE tag IN ('a', 'area') AND link <> '' AND link <> source
)
SELECT source AS url, date AS last_visit,
    (SELECT max(r.date) FROM referrals r WHERE r.link = page.source) AS last_linked
FROM live page WHERE source NOT IN (SELECT link FROM referrals JOIN live USING (source, date))
