SELECT date_aest AS session_date, sessionid, fullvisitorid, geonetwork_country,
       channel, sub_channel, channel_detail
FROM web_sessions LEFT JOIN session_channels USING (sessionid)
WHERE date_key < ${run_key}
