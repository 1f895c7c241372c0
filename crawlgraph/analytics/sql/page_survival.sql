WITH pages AS (
    SELECT source, min(date) AS birth, max(date) AS last_seen
    FROM stored_markers WHERE link = '' AND tag = '200' AND source <> '' GROUP BY source
), lives AS (
    SELECT *, (SELECT min(date) FROM stored_markers v
        WHERE v.source = pages.source AND link = '' AND tag IN ('404', '410') AND date > last_seen) AS death
    FROM pages
), ends AS (
    SELECT year(make_timestamp(birth * 1000000)) AS cohort, (coalesce(death, last_seen) - birth) // 86400 AS age_days,
        count(death) AS died, count(*) - count(death) AS censored
    FROM lives GROUP BY ALL
), risks AS (
    SELECT *, sum(died + censored) OVER (PARTITION BY cohort ORDER BY age_days DESC)::BIGINT AS at_risk FROM ends
)
SELECT cohort, age_days, at_risk, died, censored,
    product(1 - died / at_risk) OVER (PARTITION BY cohort ORDER BY age_days) AS survival
FROM risks
