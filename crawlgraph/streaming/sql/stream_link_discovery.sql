SELECT link, date AS discovered_at, source AS found_on, tag, data_origin
FROM stored_markers WHERE link <> ''
QUALIFY row_number() OVER (PARTITION BY link ORDER BY date, source, tag, data_origin) = 1
