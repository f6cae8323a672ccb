-- The starts that `payment_propensity` scores, and whether they paid in time.
SELECT DISTINCT dim_subscription_key, coalesce(paid_day - start_day BETWEEN 0 AND 60, false) AS paid
FROM ${labelled_subscriptions}
WHERE NOT plan_change AND start_day BETWEEN DATE '2020-08-01' AND DATE '2021-06-01'
