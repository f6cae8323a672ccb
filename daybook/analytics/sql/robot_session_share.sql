SELECT date_trunc('month', session_date)::DATE AS calendar_month, channel,
       count(sessionid) AS sessions,
       count(sessionid) FILTER (row_estimate IS NOT NULL) AS robot_sessions,
       robot_sessions / nullif(sessions, 0) AS robot_share
FROM ${session_base} base LEFT JOIN ${approx_heavy_visitors} robots USING (fullvisitorid)
WHERE session_date >= DATE '2018-01-01'
GROUP BY calendar_month, channel
