SELECT period, CAST(signup_date + shift AS DATE) AS calendar_date,
       channel, sub_channel, channel_detail, geonetwork_country, count(*) AS signups
FROM signups
LEFT JOIN (FROM web_sessions WHERE date_key < ${run_key}) tracked USING (sessionid)
LEFT JOIN session_channels USING (sessionid)
JOIN ${daily_periods} periods ON CAST(signup_date AS DATE) BETWEEN first_day AND last_day
GROUP BY ALL
