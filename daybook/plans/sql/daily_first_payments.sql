SELECT period, CAST(paid_day + shift AS DATE) AS calendar_date,
       channel, sub_channel, channel_detail, country AS geonetwork_country,
       initial_plan, coupon_type_first_invoice, has_paying_subscription,
       nullif(count(*) FILTER (is_first_subscription), 0) AS first_subs_payment,
       nullif(count(*) FILTER (NOT is_first_subscription), 0) AS return_subs_payment,
       count(*) AS total_subs_payment,
       nullif(count(*) FILTER (is_annual AND is_first_subscription), 0)
           AS first_subs_annual_payment,
       nullif(count(*) FILTER (is_annual AND NOT is_first_subscription), 0)
           AS return_subs_annual_payment,
       nullif(count(*) FILTER (is_annual), 0) AS total_subs_annual_payment
FROM ${labelled_subscriptions} records
JOIN channels USING (dim_channel_key)
JOIN geo_networks USING (dim_geo_network_key)
JOIN ${daily_periods} periods ON start_day BETWEEN first_day AND last_day
WHERE plan_change = false
GROUP BY ALL
