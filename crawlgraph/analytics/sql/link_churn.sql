WITH captures AS (
    SELECT source, date, coalesce(list(DISTINCT link) FILTER (link <> ''), []) AS links
    FROM stored_markers GROUP BY source, date HAVING bool_or(link = '' AND tag = '200')
), paired AS (
    SELECT *, lag(date) OVER page AS previous_date, lag(links) OVER page AS earlier
    FROM captures WINDOW page AS (PARTITION BY source ORDER BY date)
), compared AS (
    SELECT *, len(list_intersect(links, earlier)) AS kept FROM paired WHERE previous_date IS NOT NULL
)
SELECT source, date, previous_date, len(links) - kept AS added, len(earlier) - kept AS removed, kept,
    (added + removed) / greatest(added + removed + kept, 1) AS churn
FROM compared
