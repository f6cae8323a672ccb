SELECT * EXCLUDE (invoice_number)
FROM ${coupon_invoices}
WHERE invoice_number = 1 AND dim_subscription_key IS NOT NULL
