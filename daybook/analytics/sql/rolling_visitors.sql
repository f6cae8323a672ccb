SELECT calendar_date,
       count(DISTINCT fullvisitorid) FILTER (date_aest = calendar_date) AS visitors_1d,
       count(DISTINCT fullvisitorid) FILTER (date_aest > calendar_date - 7) AS visitors_7d,
       count(DISTINCT fullvisitorid) AS visitors_28d,
       visitors_1d / nullif(visitors_28d, 0) AS stickiness
FROM ${reported_days} days
LEFT JOIN web_sessions ON date_aest BETWEEN calendar_date - 27 AND calendar_date
GROUP BY calendar_date
