WITH alike AS (
    SELECT subscription_start_date, termination_date, first_successful_non_trivial_payment_date_aet,
           initial_plan, dim_channel_key, dim_geo_network_key, count(*) AS records,
           count(*) FILTER (subscription_platform = 'braintree') AS on_braintree
    FROM (SELECT DISTINCT * FROM subscriptions)
    WHERE NOT plan_change AND subscription_start_date IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('month', subscription_start_date)::DATE AS start_month,
       sum(records)::BIGINT AS starts,
       sum(least(on_braintree, records - on_braintree))::BIGINT AS duplicates,
       duplicates / starts AS duplicate_share
FROM alike
GROUP BY start_month
