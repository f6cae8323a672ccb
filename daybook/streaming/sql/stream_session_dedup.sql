SELECT DISTINCT sessionid, fullvisitorid, geonetwork_country, date_aest, date_key FROM web_sessions
