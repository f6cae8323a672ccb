WITH active AS (
    SELECT DISTINCT fullvisitorid, date_trunc('month', date_aest)::DATE AS calendar_month
    FROM web_sessions
    WHERE fullvisitorid IS NOT NULL AND date_aest IS NOT NULL
), breaks AS (
    SELECT calendar_month,
           (SELECT min(date_diff('month', past.calendar_month, active.calendar_month))
            FROM active past
            WHERE past.fullvisitorid = active.fullvisitorid
              AND past.calendar_month < active.calendar_month) AS months_away
    FROM active
)
SELECT calendar_month, count(*) AS visitors,
       count(*) FILTER (months_away IS NULL) AS new_visitors,
       count(*) FILTER (months_away = 1) AS retained_visitors,
       count(*) FILTER (months_away > 1) AS returned_visitors
FROM breaks
GROUP BY calendar_month
