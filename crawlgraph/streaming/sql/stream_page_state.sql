SELECT source, first(tag ORDER BY date DESC, tag, extras) AS status,
    first(extras ORDER BY date DESC, tag, extras) AS redirect_to,
    min(date) AS first_visit, max(date) AS last_visit, max(date) FILTER (tag = '200') AS last_ok, count(*) AS visits
FROM stored_markers WHERE link = '' GROUP BY source
