WITH records AS (
    SELECT subscription_start_date::DATE AS day, plan_change,
           (SELECT count(*) FROM channels c WHERE c.dim_channel_key = s.dim_channel_key)
               AS channels,
           (SELECT count(*) FROM geo_networks g
            WHERE g.dim_geo_network_key = s.dim_geo_network_key) AS places
    FROM subscriptions s
)
SELECT date_trunc('month', day)::DATE AS start_month,
       CASE WHEN day IS NULL THEN 'no_start'
            WHEN day < DATE '2018-01-01' THEN 'too_old'
            WHEN day >= DATE '2021-08-01' THEN 'too_new'
            WHEN plan_change THEN 'plan_change'
            WHEN plan_change IS NULL THEN 'plan_change_unknown'
            WHEN channels = 0 THEN 'no_channel'
            WHEN places = 0 THEN 'no_geo'
            ELSE 'counted' END AS reason,
       count(*) AS source_rows,
       if(reason = 'counted', sum(channels * places), 0)::BIGINT AS reported_starts
FROM records
GROUP BY start_month, reason
