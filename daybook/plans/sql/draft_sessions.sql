WITH counted AS (
    SELECT session_date AS day, channel, sub_channel, channel_detail, geonetwork_country,
           count(DISTINCT sessionid) AS sessions, count(DISTINCT fullvisitorid) AS visitors
    FROM ${session_base}
    WHERE session_date >= DATE '2019-01-01'
    GROUP BY ALL
)
SELECT period, CAST(day + shift AS DATE) AS calendar_date, counted.* EXCLUDE (day)
FROM counted, ${draft_periods} periods
