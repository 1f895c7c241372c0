WITH cleaned AS (
    SELECT *, regexp_replace(
        translate(source_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '^([^.]*):[0-9]+(\.|$)', '\1\2') AS host
    FROM stored_markers
), levels AS (
    SELECT *, unnest(generate_series(1, len(string_split(host, '.')))) AS depth FROM cleaned WHERE host <> ''
)
SELECT array_to_string(string_split(host, '.')[1:depth], '.') AS prefix, depth::INTEGER AS depth,
    count(DISTINCT host) AS hosts, count(DISTINCT source) AS pages, count(*) FILTER (link = '') AS visits,
    count(*) FILTER (link = '' AND tag = '200') AS ok_visits, count(*) FILTER (link <> '') AS links
FROM levels GROUP BY ALL
