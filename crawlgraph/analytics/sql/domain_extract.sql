WITH hosted AS (
    SELECT *,
        regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS from_host,
        regexp_extract(link, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS to_host
    FROM stored_markers
), sides AS (
    SELECT *, from_host = 'ac.test' OR ends_with(from_host, '.ac.test') AS from_inside,
        to_host = 'ac.test' OR ends_with(to_host, '.ac.test') AS to_inside
    FROM hosted
)
SELECT CASE WHEN link = '' THEN 'visit' WHEN from_inside AND to_inside THEN 'internal'
        WHEN from_inside THEN 'outbound' ELSE 'inbound' END AS direction,
    date, source_host, secure, source, link, fragment, tag, extras, data_origin
FROM sides WHERE from_inside OR to_inside
