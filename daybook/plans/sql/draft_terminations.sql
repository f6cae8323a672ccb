WITH counted AS (
    SELECT termination_date AS day, channel, sub_channel, channel_detail, geonetwork_country,
           initial_plan, coupon_type_first_invoice, has_paying_subscription,
           if(subscription_platform = 'braintree', 'braintree', 'other') AS platform_group,
           count(*) AS terminations
    FROM ${draft_subscriptions} records JOIN channels USING (dim_channel_key)
    WHERE subscription_platform = 'braintree' OR (is_latest AND subscription_platform IS NOT NULL)
    GROUP BY ALL
)
SELECT period, CAST(day + shift AS DATE) AS calendar_date, counted.* EXCLUDE (day)
FROM counted, ${draft_periods} periods
WHERE day BETWEEN DATE '2019-01-01' AND DATE '2021-07-31'
