-- What the visitor sketches summarise: each visitor's different days and channels.
SELECT DISTINCT fullvisitorid, date_aest, channel
FROM web_sessions LEFT JOIN session_channels USING (sessionid)
WHERE fullvisitorid IS NOT NULL
