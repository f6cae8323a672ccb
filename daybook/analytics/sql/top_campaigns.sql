WITH campaigns AS (
    SELECT date_trunc('month', signup_date)::DATE AS signup_month,
           channel, sub_channel, channel_detail, count(DISTINCT user_id) AS user_count
    FROM signups JOIN session_channels USING (sessionid)
    WHERE signup_date IS NOT NULL
    GROUP BY ALL
)
SELECT signup_month, channel,
       (row_number() OVER (
           PARTITION BY signup_month, channel
           ORDER BY user_count DESC, sub_channel NULLS LAST, channel_detail NULLS LAST
       ))::INT AS campaign_rank,
       sub_channel, channel_detail, user_count
FROM campaigns
QUALIFY campaign_rank <= 5
