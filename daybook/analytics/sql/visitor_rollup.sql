SELECT grain, date_trunc(grain, date_aest)::DATE AS span_start,
       grouping(geonetwork_country) = 1 AS all_countries, geonetwork_country,
       count(DISTINCT sessionid) AS sessions, count(DISTINCT fullvisitorid) AS visitors
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM web_sessions)
WHERE date_aest IS NOT NULL
GROUP BY grain, span_start, ROLLUP (geonetwork_country)
