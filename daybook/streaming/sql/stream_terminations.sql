WITH qualifying AS (
    SELECT dim_subscription_key, termination_date::DATE AS termination_day,
           'braintree' AS platform_group
    FROM subscriptions WHERE subscription_platform = 'braintree'
    UNION
    SELECT dim_subscription_key, termination_day, 'other'
    FROM ${latest_recurring_record} WHERE subscription_platform <> 'braintree'
)
SELECT termination_day, platform_group, count(*) AS terminations
FROM qualifying
WHERE termination_day IS NOT NULL
GROUP BY ALL
