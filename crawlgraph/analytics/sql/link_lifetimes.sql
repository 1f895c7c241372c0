WITH captures AS (
    SELECT *, row_number() OVER page AS ordinal, lag(date) OVER page AS previous_date, lead(date) OVER page AS next_date
    FROM (SELECT DISTINCT source, date FROM stored_markers WHERE link = '' AND tag = '200')
    WINDOW page AS (PARTITION BY source ORDER BY date)
), sightings AS (
    SELECT *, ordinal - row_number() OVER (PARTITION BY source, link ORDER BY date) AS run
    FROM (SELECT DISTINCT source, date, link FROM stored_markers WHERE link <> '') JOIN captures USING (source, date)
)
SELECT source, link, min(date) AS first_seen, max(date) AS last_seen, count(*) AS captures,
    last(next_date ORDER BY date) AS gone_at
FROM sightings GROUP BY source, link, run
