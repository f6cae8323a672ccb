-- The visitors that `visitor_segments` clusters.
SELECT fullvisitorid, count(DISTINCT sessionid) AS sessions,
       (max(date_aest) - min(date_aest))::INT AS span_days,
       (DATE '2021-07-31' - max(date_aest))::INT AS idle_days
FROM web_sessions
WHERE fullvisitorid IS NOT NULL AND date_aest <= DATE '2021-07-31'
GROUP BY ALL
