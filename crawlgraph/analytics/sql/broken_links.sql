WITH anchors AS (
    SELECT DISTINCT source, date, link FROM stored_markers WHERE tag = 'a' AND link <> ''
), checked AS (
    SELECT a.*, v.tag AS target_status, v.date AS checked_at
    FROM anchors a JOIN stored_markers v ON v.source = a.link AND v.link = ''
    QUALIFY row_number() OVER (PARTITION BY a.source, a.date, a.link ORDER BY abs(v.date - a.date), v.date, v.tag) = 1
)
SELECT * FROM checked WHERE regexp_full_match(target_status, '[45][0-9][0-9]')
