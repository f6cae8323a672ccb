-- The rows of `session_forecast`, forecast by repeating the last week of the history.
WITH daily AS (
    SELECT geonetwork_country AS country, date_aest, count(DISTINCT sessionid) AS seen
    FROM web_sessions GROUP BY ALL
), wanted AS (
    SELECT DISTINCT geonetwork_country, unnest(range(28))::INT AS days_ahead
    FROM (SELECT DISTINCT geonetwork_country FROM web_sessions WHERE date_aest <= DATE '2021-07-03')
)
SELECT geonetwork_country, DATE '2021-07-04' + days_ahead AS calendar_date,
       max(if(date_aest = DATE '2021-07-04' + days_ahead, seen, 0)) AS actual,
       max(if(date_aest = DATE '2021-06-27' + days_ahead % 7, seen, 0))::DOUBLE AS forecast
FROM wanted JOIN daily ON country IS NOT DISTINCT FROM geonetwork_country
GROUP BY geonetwork_country, days_ahead
