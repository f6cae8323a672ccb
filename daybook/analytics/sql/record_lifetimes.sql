-- The sorted lifetimes whose quantiles `approx_lifetime_quantiles` estimates.
SELECT year(subscription_start_date) AS start_year, initial_plan, list(days ORDER BY days) AS days
FROM (SELECT DISTINCT *, termination_date::DATE - subscription_start_date::DATE AS days
      FROM subscriptions)
WHERE days >= 0
GROUP BY ALL
