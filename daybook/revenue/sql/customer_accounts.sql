WITH owners AS (
    SELECT DISTINCT * FROM subscription_owners
), earliest AS (
    SELECT * FROM signups WHERE signup_date < ${run_day}
    QUALIFY signup_date = min(signup_date) OVER (PARTITION BY user_id)
), signed_up AS (
    SELECT user_id, signup_date::DATE AS signup_day, min(channel) AS signup_channel
    FROM earliest LEFT JOIN session_channels USING (sessionid) GROUP BY ALL
), held AS (
    SELECT user_id, min(subscription_start_date)::DATE AS first_start_day, count(*) AS records,
           bool_or(termination_date IS NULL OR termination_date >= ${run_day}) AS is_active
    FROM owners JOIN (SELECT DISTINCT * FROM subscriptions) USING (dim_subscription_key)
    WHERE subscription_start_date < ${run_day} GROUP BY ALL
), paid AS (
    SELECT user_id, sum(amount_cents) AS cents
    FROM owners JOIN ${paid_invoices} USING (dim_subscription_key)
    WHERE service_start < ${run_day} GROUP BY ALL
)
SELECT user_id, signup_day, signup_channel, first_start_day, coalesce(records, 0) AS record_count,
       CASE WHEN records IS NULL THEN 'prospect' WHEN is_active THEN 'active' ELSE 'lapsed' END
           AS account_state,
       coalesce(cents, 0)::BIGINT AS revenue_cents
FROM (SELECT user_id FROM signups UNION SELECT user_id FROM owners)
LEFT JOIN signed_up USING (user_id) LEFT JOIN held USING (user_id) LEFT JOIN paid USING (user_id)
