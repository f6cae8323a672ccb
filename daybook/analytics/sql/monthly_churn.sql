WITH agreements AS (
    SELECT *,
           (SELECT min(channel) FROM subscriptions JOIN channels USING (dim_channel_key)
            WHERE dim_subscription_key = agreement_key) AS channel
    FROM ${agreement_spans}
)
SELECT calendar_date AS calendar_month, channel, count(*) AS opening_base,
       count(*) FILTER (end_day <= last_day(calendar_date)) AS churned,
       churned / opening_base AS churn_rate
FROM agreements JOIN ${reported_days} days ON start_day < calendar_date
WHERE day(calendar_date) = 1 AND (end_day IS NULL OR end_day >= calendar_date)
GROUP BY calendar_date, channel
