WITH outcomes AS (
    SELECT DISTINCT dim_subscription_key, dim_coupon_key,
           first_successful_non_trivial_payment_date_aet IS NOT NULL AS has_paid,
           EXISTS (FROM subscription_transactions later
                   WHERE later.dim_subscription_key = opening.dim_subscription_key
                     AND later.dim_coupon_key = 0
                     AND later.dim_date_key > opening.dim_date_key) AS was_billed
    FROM ${coupon_invoices} opening JOIN subscriptions USING (dim_subscription_key)
    WHERE invoice_number = 1
)
SELECT dim_coupon_key, count(*) AS subscription_count,
       count(*) FILTER (has_paid) AS paying, count(*) FILTER (was_billed) AS billed_in_full,
       paying / subscription_count AS paying_rate,
       billed_in_full / subscription_count AS billed_in_full_rate
FROM outcomes
GROUP BY dim_coupon_key
