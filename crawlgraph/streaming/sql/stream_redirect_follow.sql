WITH visits AS (
    SELECT DISTINCT data_origin, source, date, tag, extras FROM stored_markers WHERE link = ''
)
SELECT r.data_origin, r.source, r.date, r.extras AS target, v.date - r.date AS delay_seconds, v.tag AS target_status
FROM visits r
LEFT JOIN visits v ON v.data_origin = r.data_origin AND v.source = r.extras AND v.date BETWEEN r.date AND r.date + 3600
WHERE r.tag IN ('301', '302', '303', '307', '308') AND r.extras <> '' AND r.extras <> r.source
QUALIFY row_number() OVER (PARTITION BY r.data_origin, r.source, r.date, r.extras ORDER BY v.date, v.tag) = 1
