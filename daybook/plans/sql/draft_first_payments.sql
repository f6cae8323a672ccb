WITH newest AS (
    SELECT CAST(max(subscription_start_date) AS DATE) AS newest_day FROM subscriptions
), members AS (
    SELECT DISTINCT first_successful_non_trivial_payment_date_aet AS day,
           channel, sub_channel, channel_detail, geonetwork_country,
           initial_plan, coupon_type_first_invoice, has_paying_subscription,
           dim_subscription_key, is_first_subscription, initial_plan LIKE '%_annual' AS is_annual
    FROM ${draft_subscriptions} records LEFT JOIN channels USING (dim_channel_key)
    WHERE plan_change = false
), counted AS (
    SELECT * EXCLUDE (dim_subscription_key, is_first_subscription, is_annual),
           count(*) FILTER (is_first_subscription) AS first_subs_payment,
           count(*) FILTER (NOT is_first_subscription) AS return_subs_payment,
           count(*) AS total_subs_payment,
           count(*) FILTER (is_annual AND is_first_subscription) AS first_subs_annual_payment,
           count(*) FILTER (is_annual AND NOT is_first_subscription) AS return_subs_annual_payment,
           count(*) FILTER (is_annual) AS total_subs_annual_payment
    FROM members
    WHERE day < (FROM newest) AND year(day) >= year((FROM newest)) - 2
    GROUP BY ALL
)
SELECT period, CAST(day + shift AS DATE) AS calendar_date, counted.* EXCLUDE (day)
FROM counted, ${draft_periods} periods
