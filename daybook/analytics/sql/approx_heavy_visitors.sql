SELECT fullvisitorid, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM web_sessions
WHERE fullvisitorid IS NOT NULL
GROUP BY fullvisitorid
QUALIFY row_estimate * 1000 >= total_rows
