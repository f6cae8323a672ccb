WITH records AS ${labelled_subscriptions},
ending AS (
    SELECT *, 'braintree' AS platform_group FROM records WHERE subscription_platform = 'braintree'
    UNION ALL
    SELECT DISTINCT *, 'other' FROM records
    WHERE subscription_platform <> 'braintree'
      AND dim_subscription_key IN (SELECT dim_subscription_key FROM ${latest_recurring_record})
)
SELECT period, CAST(end_day + shift AS DATE) AS calendar_date,
       channel, sub_channel, channel_detail, country AS geonetwork_country,
       initial_plan, coupon_type_first_invoice, has_paying_subscription,
       platform_group, count(*) AS terminations
FROM ending
JOIN channels USING (dim_channel_key)
JOIN geo_networks USING (dim_geo_network_key)
JOIN ${daily_periods} periods ON end_day BETWEEN first_day AND last_termination_day
GROUP BY ALL
