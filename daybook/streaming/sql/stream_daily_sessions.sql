SELECT date_aest AS calendar_date, channel, geonetwork_country,
       count(DISTINCT sessionid) AS sessions, count(DISTINCT fullvisitorid) AS visitors
FROM web_sessions LEFT JOIN session_channels USING (sessionid)
WHERE date_aest IS NOT NULL
GROUP BY ALL
