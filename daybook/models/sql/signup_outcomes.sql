-- The sessions that `signup_propensity` scores, and whether they led to a signup.
SELECT sessionid, EXISTS (FROM signups s WHERE s.sessionid = w.sessionid) AS signed_up
FROM web_sessions w
WHERE sessionid IS NOT NULL
GROUP BY sessionid
HAVING min(date_aest) BETWEEN DATE '2020-08-01' AND DATE '2021-07-31'
