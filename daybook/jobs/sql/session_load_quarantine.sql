WITH deliveries AS (
    SELECT *, row_number() OVER (
               PARTITION BY sessionid, fullvisitorid, geonetwork_country, date_aest, date_key
               ORDER BY loaded_at
           ) AS delivery,
           [strftime(date_aest + shift, '%Y%m%d')::INT FOR shift IN [-1, 0, 1]] AS good_keys
    FROM web_sessions
)
SELECT CASE WHEN sessionid IS NULL THEN 'no_session_id'
            WHEN date_aest IS NULL THEN 'no_date'
            WHEN date_key IS NULL OR NOT list_contains(good_keys, date_key) THEN 'bad_date_key'
            WHEN delivery > 1 THEN 'repeat'
            ELSE 'accepted' END AS outcome,
       date_trunc('month', date_aest)::DATE AS session_month, count(*) AS row_count
FROM deliveries
GROUP BY ALL
