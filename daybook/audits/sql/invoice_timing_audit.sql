WITH invoices AS (
    SELECT *,
           if(dim_date_key >= 10000000, try_strptime(dim_date_key::VARCHAR, '%Y%m%d')::DATE, NULL)
               AS day
    FROM subscription_transactions
)
SELECT date_trunc('month', day)::DATE AS invoice_month,
       CASE WHEN records.dim_subscription_key IS NULL THEN 'no_record'
            WHEN day IS NULL OR subscription_start_date IS NULL THEN 'undated'
            WHEN day < subscription_start_date::DATE THEN 'before_start'
            WHEN day > termination_date::DATE THEN 'after_end'
            ELSE 'within' END AS timing,
       count(*) AS invoices, count(*) FILTER (dim_coupon_key > 0) AS coupon_invoices
FROM invoices LEFT JOIN (SELECT DISTINCT * FROM subscriptions) records USING (dim_subscription_key)
GROUP BY ALL
