SELECT dim_subscription_key, dim_channel_key, recurly_subscription_id,
       start_day AS subscription_start_date,
       end_day AS termination_date,
       CAST(r.first_successful_payment_date_aet AS DATE) AS first_successful_payment_date_aet,
       paid_day AS first_successful_non_trivial_payment_date_aet,
       country AS geonetwork_country, initial_plan, subscription_platform,
       coupon_type_first_invoice, has_paying_subscription, plan_change, is_first_subscription,
       row_number() OVER (
           PARTITION BY recurly_subscription_id
           ORDER BY r.subscription_start_date DESC, dim_subscription_key DESC, country NULLS LAST
       ) = 1 AS is_latest
FROM (FROM ${labelled_subscriptions} QUALIFY start_day < max(start_day) OVER ()) r
LEFT JOIN geo_networks USING (dim_geo_network_key)
