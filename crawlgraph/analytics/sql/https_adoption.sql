WITH hosted AS (
    SELECT *, year(make_timestamp(date * 1000000))::INTEGER AS year,
        regexp_extract(source, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS from_host,
        regexp_extract(link, '^http://(?:[^/?]*@)?([^/?]*?)(?::[0-9]*)?(?:[/?]|$)', 1) AS to_host
    FROM stored_markers
), host_years AS (
    SELECT from_host AS host, year, bool_or(secure) AS secure
    FROM hosted WHERE link = '' AND tag = '200' AND from_host <> '' GROUP BY ALL
), compared AS (
    SELECT *, (SELECT bool_or(e.secure) FROM host_years e WHERE e.host = h.host AND e.year < h.year) AS secure_before
    FROM host_years h
)
SELECT year, string_split(host, '.')[-1] AS tld, count(*) AS hosts, count(*) FILTER (secure) AS secure_hosts,
    count(*) FILTER (secure AND NOT secure_before) AS switched_hosts,
    count(*) FILTER (secure) / count(*) AS secure_share
FROM compared GROUP BY ALL
