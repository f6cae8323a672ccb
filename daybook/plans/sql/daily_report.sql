WITH blocks AS (
    SELECT 'sessions' AS block, * FROM ${daily_sessions}
    UNION ALL BY NAME SELECT 'signups' AS block, * FROM ${daily_signups}
    UNION ALL BY NAME SELECT 'starts' AS block, * FROM ${daily_starts}
    UNION ALL BY NAME SELECT 'payments' AS block, * FROM ${daily_first_payments}
    UNION ALL BY NAME
    SELECT DISTINCT 'ends' AS block, * EXCLUDE (platform_group) FROM ${daily_terminations}
)
SELECT ${run_day} - 1 AS last_date, period, calendar_date,
       channel, sub_channel, channel_detail, geonetwork_country,
       initial_plan, coupon_type_first_invoice, has_paying_subscription,
       sum(if(origin = 'sessions', b.sessions, 0))::BIGINT AS sessions,
       sum(if(origin = 'sessions', b.visitors, 0))::BIGINT AS visitors,
       sum(if(origin = 'signups', b.signups, 0))::BIGINT AS signups,
       sum(if(origin = 'signups_ly', b.signups, 0))::BIGINT AS signups_ly,
       sum(if(origin = 'starts', b.first_subs, 0))::BIGINT AS first_subs,
       sum(if(origin = 'starts', b.return_subs, 0))::BIGINT AS return_subs,
       sum(if(origin = 'starts', b.total_subs, 0))::BIGINT AS total_subs,
       sum(if(origin = 'starts', b.first_subs_annual, 0))::BIGINT AS first_subs_annual,
       sum(if(origin = 'starts', b.return_subs_annual, 0))::BIGINT AS return_subs_annual,
       sum(if(origin = 'starts', b.total_subs_annual, 0))::BIGINT AS total_subs_annual,
       sum(if(origin = 'starts_ly', b.first_subs, 0))::BIGINT AS first_subs_ly,
       sum(if(origin = 'starts_ly', b.return_subs, 0))::BIGINT AS return_subs_ly,
       sum(if(origin = 'starts_ly', b.total_subs, 0))::BIGINT AS total_subs_ly,
       sum(if(origin = 'starts_ly', b.first_subs_annual, 0))::BIGINT AS first_subs_annual_ly,
       sum(if(origin = 'starts_ly', b.return_subs_annual, 0))::BIGINT AS return_subs_annual_ly,
       sum(if(origin = 'starts_ly', b.total_subs_annual, 0))::BIGINT AS total_subs_annual_ly,
       sum(if(origin = 'payments', b.first_subs_payment, 0))::BIGINT AS first_subs_payment,
       sum(if(origin = 'payments', b.return_subs_payment, 0))::BIGINT AS return_subs_payment,
       sum(if(origin = 'payments', b.total_subs_payment, 0))::BIGINT AS total_subs_payment,
       sum(if(origin = 'payments', b.first_subs_annual_payment, 0))::BIGINT
           AS first_subs_annual_payment,
       sum(if(origin = 'payments', b.return_subs_annual_payment, 0))::BIGINT
           AS return_subs_annual_payment,
       sum(if(origin = 'payments', b.total_subs_annual_payment, 0))::BIGINT
           AS total_subs_annual_payment,
       sum(if(origin = 'payments_ly', b.first_subs_payment, 0))::BIGINT AS first_subs_payment_ly,
       sum(if(origin = 'payments_ly', b.return_subs_payment, 0))::BIGINT AS return_subs_payment_ly,
       sum(if(origin = 'payments_ly', b.total_subs_payment, 0))::BIGINT AS total_subs_payment_ly,
       sum(if(origin = 'payments_ly', b.first_subs_annual_payment, 0))::BIGINT
           AS first_subs_annual_payment_ly,
       sum(if(origin = 'payments_ly', b.return_subs_annual_payment, 0))::BIGINT
           AS return_subs_annual_payment_ly,
       sum(if(origin = 'payments_ly', b.total_subs_annual_payment, 0))::BIGINT
           AS total_subs_annual_payment_ly,
       sum(if(origin = 'ends', b.terminations, 0))::BIGINT AS terminations,
       sum(if(origin = 'ends_ly', b.terminations, 0))::BIGINT AS terminations_ly,
       sum(if(origin = 'sessions_ly', b.sessions, 0))::BIGINT AS sessions_ly,
       sum(if(origin = 'sessions_ly', b.visitors, 0))::BIGINT AS visitors_ly
FROM (SELECT *, block || if(period = 'Last Year', '_ly', '') AS origin FROM blocks) b
GROUP BY ALL
