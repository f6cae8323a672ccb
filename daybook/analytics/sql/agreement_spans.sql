WITH records AS (
    SELECT DISTINCT *, (subscription_start_date, dim_subscription_key) AS place,
           if(subscription_platform = 'braintree' OR recurly_subscription_id IS NULL,
              'key ' || dim_subscription_key, 'id ' || recurly_subscription_id) AS agreement
    FROM subscriptions
    WHERE subscription_start_date IS NOT NULL
), folded AS (
    SELECT first(dim_subscription_key ORDER BY place) AS agreement_key,
           first(initial_plan ORDER BY place) AS initial_plan,
           min(subscription_start_date)::DATE AS start_day,
           last(termination_date ORDER BY place)::DATE AS end_day,
           count(*) AS record_count,
           count(*) FILTER (plan_change) AS plan_changes
    FROM records
    GROUP BY agreement
)
SELECT * REPLACE (if(end_day < start_day, start_day, end_day) AS end_day) FROM folded
