WITH links(child_table, parent_table, key_name) AS (VALUES
    ('subscriptions', 'channels', 'dim_channel_key'),
    ('subscriptions', 'geo_networks', 'dim_geo_network_key'),
    ('subscription_transactions', 'subscriptions', 'dim_subscription_key'),
    ('subscription_transactions', 'coupons', 'dim_coupon_key'),
    ('signups', 'web_sessions', 'sessionid'),
    ('signups', 'session_channels', 'sessionid'),
    ('web_sessions', 'session_channels', 'sessionid'),
    ('session_channels', 'web_sessions', 'sessionid')
), cells(table_name, key_name, key_value) AS (
    SELECT 'subscriptions', 'dim_channel_key', dim_channel_key::VARCHAR
    FROM subscriptions
    UNION ALL SELECT 'channels', 'dim_channel_key', dim_channel_key::VARCHAR
    FROM channels
    UNION ALL SELECT 'subscriptions', 'dim_geo_network_key', dim_geo_network_key::VARCHAR
    FROM subscriptions
    UNION ALL SELECT 'geo_networks', 'dim_geo_network_key', dim_geo_network_key::VARCHAR
    FROM geo_networks
    UNION ALL SELECT 'subscription_transactions', 'dim_subscription_key',
        dim_subscription_key::VARCHAR
    FROM subscription_transactions
    UNION ALL SELECT 'subscriptions', 'dim_subscription_key', dim_subscription_key::VARCHAR
    FROM subscriptions
    UNION ALL SELECT 'subscription_transactions', 'dim_coupon_key', dim_coupon_key::VARCHAR
    FROM subscription_transactions
    UNION ALL SELECT 'coupons', 'dim_coupon_key', dim_coupon_key::VARCHAR
    FROM coupons
    UNION ALL SELECT 'signups', 'sessionid', sessionid::VARCHAR
    FROM signups
    UNION ALL SELECT 'web_sessions', 'sessionid', sessionid::VARCHAR
    FROM web_sessions
    UNION ALL SELECT 'session_channels', 'sessionid', sessionid::VARCHAR
    FROM session_channels
), parents AS (
    SELECT DISTINCT * FROM cells
)
SELECT child_table, parent_table,
       count(child.table_name) AS child_rows,
       child_rows - count(child.key_value) AS null_rows,
       count(child.key_value) FILTER (parent.key_value IS NULL) AS orphan_rows,
       count(DISTINCT child.key_value) FILTER (parent.key_value IS NULL) AS orphan_keys
FROM links
LEFT JOIN cells child ON child.table_name = child_table AND child.key_name = links.key_name
LEFT JOIN parents parent
  ON parent.table_name = parent_table AND parent.key_name = links.key_name
 AND parent.key_value = child.key_value
GROUP BY child_table, parent_table
