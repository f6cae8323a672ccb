SELECT period, CAST(session_date + shift AS DATE) AS calendar_date,
       channel, sub_channel, channel_detail, geonetwork_country,
       count(sessionid) AS sessions, count(DISTINCT fullvisitorid) AS visitors
FROM ${session_base} base
JOIN ${daily_periods} periods
  ON session_date >= first_day AND (period = 'Current Year' OR session_date <= last_day)
GROUP BY ALL
