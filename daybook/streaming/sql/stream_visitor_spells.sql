WITH openings AS (
    SELECT fullvisitorid, date_aest AS first_day
    FROM (SELECT DISTINCT fullvisitorid, date_aest FROM web_sessions WHERE date_aest IS NOT NULL)
    QUALIFY count(*) OVER (
        PARTITION BY fullvisitorid ORDER BY date_aest RANGE INTERVAL 7 DAY PRECEDING
    ) = 1
)
SELECT w.fullvisitorid, first_day, max(date_aest) AS last_day,
       count(DISTINCT date_aest) AS active_days, count(DISTINCT sessionid) AS sessions
FROM web_sessions w
ASOF JOIN openings o ON w.fullvisitorid = o.fullvisitorid AND date_aest >= first_day
GROUP BY ALL
