WITH counted(table_name, key_value, row_count, variants) AS (
    SELECT 'subscriptions', dim_subscription_key::VARCHAR, count(*), count(DISTINCT content)
    FROM subscriptions content GROUP BY ALL
    UNION ALL
    SELECT 'channels', dim_channel_key::VARCHAR, count(*), count(DISTINCT content)
    FROM channels content GROUP BY ALL
    UNION ALL
    SELECT 'geo_networks', dim_geo_network_key::VARCHAR, count(*), count(DISTINCT content)
    FROM geo_networks content GROUP BY ALL
    UNION ALL
    SELECT 'coupons', dim_coupon_key::VARCHAR, count(*), count(DISTINCT content)
    FROM coupons content GROUP BY ALL
    UNION ALL
    SELECT 'web_sessions', sessionid::VARCHAR, count(*), count(DISTINCT content)
    FROM (SELECT * EXCLUDE (loaded_at) FROM web_sessions) content GROUP BY ALL
    UNION ALL
    SELECT 'session_channels', sessionid::VARCHAR, count(*), count(DISTINCT content)
    FROM (SELECT * EXCLUDE (loaded_at) FROM session_channels) content GROUP BY ALL
)
SELECT * FROM counted WHERE key_value IS NOT NULL AND row_count > 1
