WITH events AS (
    SELECT 'web_sessions' AS table_name, date_aest AS day, loaded_at FROM web_sessions
    UNION ALL SELECT 'signups', CAST(signup_date AS DATE), loaded_at FROM signups
    UNION ALL
    SELECT 'subscription_transactions',
           if(dim_date_key >= 10000000, try_strptime(dim_date_key::VARCHAR, '%Y%m%d')::DATE, NULL),
           loaded_at
    FROM subscription_transactions
), lags AS (
    SELECT table_name, (loaded_at::DATE - day)::INT AS lag_days, count(*) AS row_count
    FROM events GROUP BY ALL
)
SELECT *,
       (SELECT sum(row_count) FILTER (peer.lag_days <= lags.lag_days) / sum(row_count)
        FROM lags peer
        WHERE peer.table_name = lags.table_name AND peer.lag_days IS NOT NULL) AS arrived_share
FROM lags
