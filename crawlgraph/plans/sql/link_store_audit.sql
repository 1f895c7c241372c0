WITH judged AS (
    SELECT *, CASE
        WHEN source = '' THEN 'no_source'
        WHEN link = '' THEN if(regexp_full_match(tag, '[1-5][0-9][0-9]'), NULL, 'bad_status')
        WHEN NOT bool_or(link = '' AND tag = '200') OVER (PARTITION BY data_origin, source, date) THEN 'no_visit'
        WHEN tag NOT IN ('a', 'link', 'script', 'form', 'area') OR starts_with(link, 'https:')
            OR tag = 'a' AND strlen(extras) > 256 THEN 'bad_link'
    END AS fault
    FROM stored_markers
)
SELECT *, count(fault) OVER (PARTITION BY data_origin, source, date) > 0 AS quarantined FROM judged
