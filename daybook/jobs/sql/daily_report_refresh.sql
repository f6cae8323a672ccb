WITH earlier AS (SELECT * EXCLUDE (last_date) FROM ${report_snapshot 2021-07-25}),
later AS (SELECT * EXCLUDE (last_date) FROM ${daily_report}),
differing AS (
    SELECT *, 1 AS side FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, -1 FROM (FROM earlier EXCEPT FROM later)
)
SELECT period, calendar_date, channel, sub_channel, channel_detail, geonetwork_country,
       initial_plan, coupon_type_first_invoice, has_paying_subscription,
       CASE sum(side) WHEN 1 THEN 'insert' WHEN -1 THEN 'delete' ELSE 'update' END AS change_type,
       sum(side * (sessions + sessions_ly))::BIGINT AS sessions_delta,
       sum(side * (visitors + visitors_ly))::BIGINT AS visitors_delta,
       sum(side * (signups + signups_ly))::BIGINT AS signups_delta,
       sum(side * (total_subs + total_subs_ly))::BIGINT AS total_subs_delta,
       sum(side * (total_subs_payment + total_subs_payment_ly))::BIGINT AS total_subs_payment_delta,
       sum(side * (terminations + terminations_ly))::BIGINT AS terminations_delta
FROM differing
GROUP BY ALL
