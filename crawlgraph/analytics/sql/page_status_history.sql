WITH visits AS (
    SELECT source, date, tag, extras FROM stored_markers WHERE link = ''
    QUALIFY row_number() OVER (PARTITION BY source, date ORDER BY tag, extras) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY date)
        - row_number() OVER (PARTITION BY source, tag, extras ORDER BY date) AS run
    FROM visits
)
SELECT source, min(date) AS valid_from, lead(min(date)) OVER (PARTITION BY source ORDER BY min(date)) AS valid_to,
    tag AS status, extras AS redirect_to, count(*) AS observations
FROM numbered GROUP BY source, tag, extras, run
