WITH labels AS (
    SELECT DISTINCT sessionid, channel, sub_channel, channel_detail FROM session_channels
), per_session AS (
    SELECT min(date_aest) AS session_date,
           (SELECT count(*) FROM labels WHERE labels.sessionid = w.sessionid) AS attributions
    FROM web_sessions w
    WHERE sessionid IS NOT NULL
    GROUP BY sessionid
)
SELECT session_date, count(*) AS sessions,
       count(*) FILTER (attributions = 0) AS unattributed,
       count(*) FILTER (attributions = 1) AS attributed,
       count(*) FILTER (attributions > 1) AS conflicting,
       (attributed + conflicting) / sessions AS coverage
FROM per_session
GROUP BY session_date
