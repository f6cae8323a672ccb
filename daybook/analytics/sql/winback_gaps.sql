WITH linked AS (
    SELECT plan_change, subscription_start_date::DATE AS day,
           day - lag(termination_date::DATE) OVER history AS days_away,
           initial_plan IS NOT DISTINCT FROM lag(initial_plan) OVER history AS keeps_plan
    FROM (SELECT DISTINCT * FROM subscriptions)
    WHERE recurly_subscription_id IS NOT NULL AND subscription_start_date IS NOT NULL
    WINDOW history AS (
        PARTITION BY recurly_subscription_id ORDER BY subscription_start_date, dim_subscription_key
    )
)
SELECT date_trunc('month', day)::DATE AS comeback_month, (days_away // 30)::INT AS months_away,
       count(*) AS comebacks, count(*) FILTER (keeps_plan) AS on_same_plan
FROM linked
WHERE NOT plan_change AND days_away >= 0
GROUP BY ALL
