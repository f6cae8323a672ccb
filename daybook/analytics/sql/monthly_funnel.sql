WITH stages AS (
    SELECT date_trunc('month', calendar_date)::DATE AS calendar_month, channel, geonetwork_country,
           sum(sessions)::BIGINT AS sessions, sum(signups)::BIGINT AS signups,
           sum(total_subs)::BIGINT AS starts,
           sum(if(has_paying_subscription = 'paying sub >$1', total_subs, 0))::BIGINT
               AS paying_starts
    FROM ${daily_report}
    WHERE period = 'Current Year' AND calendar_date BETWEEN DATE '2018-01-01' AND DATE '2021-07-31'
    GROUP BY ALL
)
SELECT *,
       signups / nullif(sessions, 0) AS signup_rate,
       starts / nullif(signups, 0) AS start_rate,
       paying_starts / nullif(starts, 0) AS paying_rate
FROM stages
