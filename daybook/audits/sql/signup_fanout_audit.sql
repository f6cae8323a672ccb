WITH factors AS (
    SELECT user_id, signup_date,
           greatest((SELECT count(*) FROM web_sessions w WHERE w.sessionid = s.sessionid), 1)
           * greatest((SELECT count(*) FROM session_channels c WHERE c.sessionid = s.sessionid), 1)
           AS factor
    FROM signups s
)
SELECT CAST(signup_date AS DATE) AS signup_day,
       count(*) AS signup_rows, count(DISTINCT user_id) AS user_count,
       sum(factor)::BIGINT AS inflated_signups,
       count(*) FILTER (factor > 1) AS affected_rows, max(factor) AS max_factor
FROM factors
GROUP BY ALL
