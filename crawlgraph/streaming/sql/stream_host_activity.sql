SELECT floor(date / 3600)::BIGINT * 3600 AS window_start, source_host,
    count(*) FILTER (link = '') AS visits,
    count(*) FILTER (link = '' AND tag = '200') AS ok,
    count(*) FILTER (link = '' AND regexp_full_match(tag, '3[0-9][0-9]')) AS redirects,
    count(*) FILTER (link = '' AND regexp_full_match(tag, '[45][0-9][0-9]')) AS failures,
    count(*) FILTER (link <> '') AS links
FROM stored_markers GROUP BY ALL
