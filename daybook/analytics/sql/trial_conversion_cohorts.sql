WITH trials AS (
    SELECT DISTINCT dim_subscription_key, initial_plan, subscription_start_date::DATE AS day,
           first_successful_non_trivial_payment_date_aet::DATE - day AS wait
    FROM subscriptions
    WHERE NOT plan_change AND subscription_started_on_trial AND subscription_platform = 'recurly'
      AND day BETWEEN DATE '2021-02-08' AND DATE '2021-07-31'
)
SELECT date_trunc('week', day)::DATE AS start_week, initial_plan, count(*) AS trials,
       count(*) FILTER (day + 14 <= DATE '2021-07-31') AS matured_14,
       count(*) FILTER (day + 14 <= DATE '2021-07-31' AND wait BETWEEN 0 AND 14) AS paid_14,
       paid_14 / nullif(matured_14, 0) AS rate_14,
       count(*) FILTER (day + 45 <= DATE '2021-07-31') AS matured_45,
       count(*) FILTER (day + 45 <= DATE '2021-07-31' AND wait BETWEEN 0 AND 45) AS paid_45,
       paid_45 / nullif(matured_45, 0) AS rate_45
FROM trials
GROUP BY start_week, initial_plan
