WITH linked AS (
    SELECT plan_change, lag(initial_plan) OVER history AS from_plan, initial_plan AS to_plan,
           subscription_start_date::DATE - lag(subscription_start_date::DATE) OVER history AS days
    FROM (SELECT DISTINCT * FROM subscriptions)
    WHERE recurly_subscription_id IS NOT NULL AND subscription_start_date IS NOT NULL
    WINDOW history AS (
        PARTITION BY recurly_subscription_id ORDER BY subscription_start_date, dim_subscription_key
    )
)
SELECT from_plan, to_plan, count(*) AS moves, avg(days) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_plan) AS move_share
FROM linked
WHERE plan_change AND days IS NOT NULL
GROUP BY from_plan, to_plan
