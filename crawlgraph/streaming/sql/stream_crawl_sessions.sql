WITH visits AS (
    SELECT *, date - lag(date) OVER (PARTITION BY data_origin, source_host ORDER BY date) > 1800 AS after_gap
    FROM (SELECT DISTINCT * FROM stored_markers WHERE link = '')
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY data_origin, source_host ORDER BY date) AS session
    FROM visits
)
SELECT data_origin, source_host, min(date) AS session_start, max(date) AS session_end, count(*) AS visits,
    count(*) FILTER (tag IN ('429', '503')) AS throttled
FROM numbered GROUP BY data_origin, source_host, session
