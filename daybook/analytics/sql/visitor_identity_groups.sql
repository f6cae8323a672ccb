WITH RECURSIVE links AS (
    SELECT DISTINCT a.fullvisitorid AS here, b.fullvisitorid AS there
    FROM web_sessions a JOIN web_sessions b USING (sessionid)
    WHERE a.fullvisitorid <> b.fullvisitorid
), reach(fullvisitorid, reached) AS (
    SELECT fullvisitorid, fullvisitorid FROM web_sessions WHERE fullvisitorid IS NOT NULL
    UNION
    SELECT fullvisitorid, there FROM reach JOIN links ON reached = here
)
SELECT fullvisitorid, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY fullvisitorid
