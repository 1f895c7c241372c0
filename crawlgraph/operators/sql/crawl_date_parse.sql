WITH responses AS (
    SELECT record_id, regexp_extract(
        warc_date,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)$',
        ['time', 'zone']) AS parts
    FROM warc_records WHERE warc_type = 'response' AND starts_with(warc_content_type, 'application/http')
), dated AS (
    SELECT record_id, epoch(TRY_CAST(parts.time || parts.zone AS TIMESTAMPTZ))::BIGINT AS date FROM responses
)
SELECT *, CASE WHEN date IS NULL THEN 'Date parsing error' END AS error_type FROM dated
