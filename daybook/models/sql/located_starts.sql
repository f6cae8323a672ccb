-- The starts that `unattributed_start_allocation` spreads, with what is known of each.
SELECT date_trunc('month', min(subscription_start_date))::DATE AS start_month,
       min(channel) AS channel, min(country) AS country
FROM subscriptions
LEFT JOIN channels USING (dim_channel_key)
LEFT JOIN geo_networks USING (dim_geo_network_key)
WHERE NOT plan_change AND subscription_start_date IS NOT NULL
GROUP BY dim_subscription_key
