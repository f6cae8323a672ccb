WITH typed AS (
    SELECT dim_subscription_key, dim_coupon_key, dim_date_key,
           if(discount_percent = 100 OR contains(lower(coupon_name), 'free'),
              'full free', 'partial free') AS coupon_type
    FROM subscription_transactions JOIN coupons USING (dim_coupon_key)
    WHERE dim_coupon_key > 0
)
SELECT dim_subscription_key,
       row_number() OVER (
           PARTITION BY dim_subscription_key
           ORDER BY dim_date_key NULLS LAST, dim_coupon_key, coupon_type
       ) AS invoice_number,
       dim_coupon_key, dim_date_key, coupon_type
FROM typed
