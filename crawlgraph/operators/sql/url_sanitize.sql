SELECT link_id,
    regexp_replace(
        regexp_replace(coalesce(href, ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
        '[\n\t\r\x08]', '', 'g'
    ) AS sanitized
FROM raw_links
