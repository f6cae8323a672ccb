WITH users AS (
    SELECT user_id, min(signup_date)::DATE AS signup_day, min(fullvisitorid) AS visitor
    FROM signups LEFT JOIN web_sessions USING (sessionid)
    GROUP BY user_id
    HAVING signup_day IS NOT NULL
), touches AS (
    SELECT DISTINCT fullvisitorid, date_aest, channel
    FROM web_sessions JOIN session_channels USING (sessionid)
    WHERE channel IS NOT NULL
), shares AS (
    SELECT signup_day, channel,
           rank() OVER (PARTITION BY user_id ORDER BY date_aest) = 1 AS is_first,
           rank() OVER (PARTITION BY user_id ORDER BY date_aest DESC) = 1 AS is_last,
           1 / count(*) OVER (PARTITION BY user_id, date_aest) AS share_of_day,
           1 / count(*) OVER (PARTITION BY user_id) AS share_of_all
    FROM users
    LEFT JOIN touches ON visitor = fullvisitorid AND signup_day - date_aest BETWEEN 0 AND 29
)
SELECT date_trunc('month', signup_day)::DATE AS signup_month, channel,
       sum(if(is_first, share_of_day, 0)) AS first_touch,
       sum(if(is_last, share_of_day, 0)) AS last_touch,
       sum(share_of_all) AS equal_share
FROM shares
GROUP BY ALL
