WITH blocks AS (
    FROM ${draft_starts}
    UNION ALL BY NAME FROM ${draft_first_payments}
    UNION ALL BY NAME FROM ${draft_sessions}
    UNION ALL BY NAME FROM ${draft_signups}
    UNION ALL BY NAME FROM ${draft_terminations}
)
SELECT period, calendar_date, channel, sub_channel, channel_detail, geonetwork_country,
       initial_plan, coupon_type_first_invoice, has_paying_subscription,
       if(period = 'C', coalesce(b.sessions, 0), 0) AS sessions,
       if(period = 'C', coalesce(b.visitors, 0), 0) AS visitors,
       if(period = 'C', coalesce(b.signups, 0), 0) AS signups,
       if(period = 'C', coalesce(b.terminations, 0), 0) AS terminations,
       if(period = 'L', coalesce(b.sessions, 0), 0) AS sessions_ly,
       if(period = 'L', coalesce(b.visitors, 0), 0) AS visitors_ly,
       if(period = 'L', coalesce(b.signups, 0), 0) AS signups_ly,
       if(period = 'L', coalesce(b.terminations, 0), 0) AS terminations_ly,
       if(period = 'C', coalesce(b.first_subs, 0), 0) AS first_subs,
       if(period = 'C', coalesce(b.return_subs, 0), 0) AS return_subs,
       if(period = 'C', coalesce(b.total_subs, 0), 0) AS total_subs,
       if(period = 'C', coalesce(b.first_subs_annual, 0), 0) AS first_subs_annual,
       if(period = 'C', coalesce(b.return_subs_annual, 0), 0) AS return_subs_annual,
       if(period = 'C', coalesce(b.total_subs_annual, 0), 0) AS total_subs_annual,
       if(period = 'L', coalesce(b.first_subs, 0), 0) AS first_subs_ly,
       if(period = 'L', coalesce(b.return_subs, 0), 0) AS return_subs_ly,
       if(period = 'L', coalesce(b.total_subs, 0), 0) AS total_subs_ly,
       if(period = 'L', coalesce(b.first_subs_annual, 0), 0) AS first_subs_annual_ly,
       if(period = 'L', coalesce(b.return_subs_annual, 0), 0) AS return_subs_annual_ly,
       if(period = 'L', coalesce(b.total_subs_annual, 0), 0) AS total_subs_annual_ly,
       if(period = 'C', coalesce(b.first_subs_payment, 0), 0) AS first_subs_payment,
       if(period = 'C', coalesce(b.return_subs_payment, 0), 0) AS return_subs_payment,
       if(period = 'C', coalesce(b.total_subs_payment, 0), 0) AS total_subs_payment,
       if(period = 'C', coalesce(b.first_subs_annual_payment, 0), 0) AS first_subs_annual_payment,
       if(period = 'C', coalesce(b.return_subs_annual_payment, 0), 0) AS return_subs_annual_payment,
       if(period = 'C', coalesce(b.total_subs_annual_payment, 0), 0) AS total_subs_annual_payment,
       if(period = 'L', coalesce(b.first_subs_payment, 0), 0) AS first_subs_payment_ly,
       if(period = 'L', coalesce(b.return_subs_payment, 0), 0) AS return_subs_payment_ly,
       if(period = 'L', coalesce(b.total_subs_payment, 0), 0) AS total_subs_payment_ly,
       if(period = 'L', coalesce(b.first_subs_annual_payment, 0), 0)
           AS first_subs_annual_payment_ly,
       if(period = 'L', coalesce(b.return_subs_annual_payment, 0), 0)
           AS return_subs_annual_payment_ly,
       if(period = 'L', coalesce(b.total_subs_annual_payment, 0), 0) AS total_subs_annual_payment_ly
FROM blocks b
