WITH parsed AS (
    SELECT regexp_replace(log_name, '\.json\.gz$', '') AS archive, CASE WHEN json_valid(line) THEN line END AS entry
    FROM error_lines WHERE line <> ''
), readable AS (
    SELECT archive, CASE WHEN json_type(entry, '$.ErrorType') = 'VARCHAR' THEN entry END AS entry FROM parsed
), fields AS (
    SELECT archive, coalesce(entry ->> '$.ErrorType', 'unreadable') AS error_type,
        CASE WHEN json_type(entry, '$.SourcePage') = 'VARCHAR' THEN entry ->> '$.SourcePage' END AS page,
        CASE WHEN json_type(entry, '$.Message') = 'VARCHAR' THEN entry ->> '$.Message' END AS message
    FROM readable
), counted AS (
    SELECT *, count(message) OVER (PARTITION BY archive, error_type, message) AS uses,
        bool_or(error_type NOT IN ('Date parsing error', 'Not an URL', 'Link normalization failed'))
            OVER (PARTITION BY archive) AS needs_rerun
    FROM fields
)
SELECT archive, error_type, count(*) AS entries, count(DISTINCT nullif(page, '')) AS pages,
    first(message ORDER BY uses DESC, message) AS top_message, needs_rerun
FROM counted GROUP BY archive, error_type, needs_rerun
