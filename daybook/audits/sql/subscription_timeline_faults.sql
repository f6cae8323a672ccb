WITH records AS (
    SELECT DISTINCT dim_subscription_key, recurly_subscription_id AS id,
           subscription_platform AS platform,
           subscription_start_date AS began, termination_date AS ended,
           first_successful_payment_date_aet AS paid,
           first_successful_non_trivial_payment_date_aet AS paid_more
    FROM subscriptions
), verdicts AS (
    SELECT dim_subscription_key,
           began IS NULL AS no_start,
           ended < began AS ends_before_start,
           paid < began OR paid_more < began AS paid_before_start,
           paid_more IS NOT NULL AND (paid IS NULL OR paid > paid_more) AS payments_out_of_order,
           platform IS NULL OR (lower(trim(platform, ' ')) IN ('recurly', 'braintree')
                                AND platform NOT IN ('recurly', 'braintree')) AS platform_spelling,
           id IS NULL AND platform <> 'braintree' AS no_recurring_id,
           EXISTS (FROM records later
                   WHERE later.id = r.id AND later.began > r.began
                     AND (r.ended IS NULL OR r.ended > later.began)) AS overlaps_next
    FROM records r
)
SELECT dim_subscription_key, fault
FROM verdicts UNPIVOT (applies FOR fault IN (COLUMNS(* EXCLUDE (dim_subscription_key))))
WHERE applies
