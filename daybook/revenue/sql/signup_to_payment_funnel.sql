WITH users AS (
    SELECT user_id, signup_day, signup_channel FROM ${customer_accounts} WHERE signup_day IS NOT NULL
), records AS (
    SELECT user_id, plan_change, subscription_start_date::DATE AS start_day,
           first_successful_non_trivial_payment_date_aet::DATE AS payment_day
    FROM subscription_owners JOIN subscriptions USING (dim_subscription_key)
), starts AS (
    SELECT user_id, min(start_day) AS started_on FROM users JOIN records USING (user_id)
    WHERE NOT plan_change AND start_day >= signup_day AND start_day < ${run_day} GROUP BY ALL
), payments AS (
    SELECT user_id, min(payment_day) AS paid_on FROM starts JOIN records USING (user_id)
    WHERE payment_day >= started_on AND payment_day < ${run_day} GROUP BY ALL
), renewals AS (
    SELECT user_id, min(service_start) AS renewed_on
    FROM payments JOIN subscription_owners USING (user_id)
    JOIN ${paid_invoices} USING (dim_subscription_key)
    WHERE amount_cents > 100 AND service_start > paid_on AND service_start < ${run_day} GROUP BY ALL
)
SELECT date_trunc('month', signup_day)::DATE AS signup_month, signup_channel,
       count(*) AS user_count, count(started_on) AS started, count(paid_on) AS paid,
       count(renewed_on) AS renewed, count(paid_on) / count(*) AS paid_rate,
       avg(paid_on - signup_day) AS mean_days_to_payment
FROM users
LEFT JOIN starts USING (user_id) LEFT JOIN payments USING (user_id) LEFT JOIN renewals USING (user_id)
GROUP BY ALL
