WITH counted AS (
    SELECT CAST(signup_date AS DATE) AS day, count(*) AS signups
    FROM signups
    LEFT JOIN web_sessions USING (sessionid)
    LEFT JOIN session_channels USING (sessionid)
    GROUP BY ALL
)
SELECT period, CAST(day + shift AS DATE) AS calendar_date, signups
FROM counted, ${draft_periods} periods
WHERE day BETWEEN DATE '2019-01-01' AND DATE '2021-07-31'
