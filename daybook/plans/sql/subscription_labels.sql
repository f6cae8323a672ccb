SELECT dim_subscription_key, coupon_type_first_invoice, has_paying_subscription, is_annual
FROM ${labelled_subscriptions}
