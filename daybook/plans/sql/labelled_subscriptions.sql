-- Every subscription row with its days and its three labels.
SELECT s.*,
       CAST(subscription_start_date AS DATE) AS start_day,
       CAST(termination_date AS DATE) AS end_day,
       CAST(first_successful_non_trivial_payment_date_aet AS DATE) AS paid_day,
       coalesce(
           if(subscription_started_on_trial AND subscription_platform = 'recurly'
              AND start_day >= DATE '2021-02-08', 'free trial', NULL),
           opening.coupon_type,
           'no coupon'
       ) AS coupon_type_first_invoice,
       CASE WHEN paid_day IS NOT NULL THEN 'paying sub >$1'
            WHEN first_successful_payment_date_aet IS NOT NULL THEN 'paying sub $1 coupon or less'
            ELSE 'on free trial/free coupon'
       END AS has_paying_subscription,
       coalesce(initial_plan LIKE '%_annual', false) AS is_annual
FROM subscriptions s
LEFT JOIN (FROM ${coupon_invoices} WHERE invoice_number = 1) opening USING (dim_subscription_key)
