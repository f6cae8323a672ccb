WITH waits AS (
    SELECT date_trunc('month', start_day)::DATE AS start_month, coupon_type_first_invoice,
           list_sort(list((paid_day - start_day)::INT)) AS days
    FROM (SELECT DISTINCT * FROM ${labelled_subscriptions})
    WHERE NOT plan_change AND paid_day >= start_day
    GROUP BY ALL
)
SELECT start_month, coupon_type_first_invoice, len(days) AS payers, list_avg(days) AS mean_days,
       days[(payers + 1) // 2] AS median_days, days[(9 * payers + 9) // 10] AS p90_days,
       days[-1] AS max_days
FROM waits
