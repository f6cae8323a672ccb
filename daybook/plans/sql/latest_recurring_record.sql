SELECT recurly_subscription_id, dim_subscription_key, subscription_platform,
       CAST(subscription_start_date AS DATE) AS start_day,
       CAST(termination_date AS DATE) AS termination_day,
       count(DISTINCT dim_subscription_key) OVER same_id AS record_count
FROM subscriptions
WHERE recurly_subscription_id IS NOT NULL
WINDOW same_id AS (PARTITION BY recurly_subscription_id)
QUALIFY row_number() OVER (
    same_id ORDER BY subscription_start_date DESC NULLS FIRST, dim_subscription_key DESC
) = 1
