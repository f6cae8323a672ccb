-- The paths behind `channel_removal_attribution`: each visitor's channels in order, and the end.
WITH conversions AS (
    SELECT fullvisitorid, min(signup_date)::DATE AS day
    FROM web_sessions JOIN signups USING (sessionid) GROUP BY ALL
)
SELECT list(channel ORDER BY date_aest, channel) AS channels, day IS NOT NULL AS converted
FROM ${channel_visits} visits LEFT JOIN conversions USING (fullvisitorid)
WHERE channel IS NOT NULL AND date_aest <= coalesce(day, 'infinity')
GROUP BY fullvisitorid, day
