SELECT user_id, s.sessionid, signup_date::DATE AS signup_day, channel, sub_channel, channel_detail,
       c.sessionid IS NOT NULL AS matched
FROM signups s
LEFT JOIN session_channels c
  ON c.sessionid = s.sessionid
 AND c.loaded_at BETWEEN s.loaded_at - INTERVAL 48 HOUR AND s.loaded_at + INTERVAL 48 HOUR
