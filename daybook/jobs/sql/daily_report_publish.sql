SELECT last_date, period, date_trunc('month', calendar_date)::DATE AS calendar_month,
       count(*) AS report_rows,
       sum(sessions + sessions_ly)::BIGINT AS sessions,
       sum(signups + signups_ly)::BIGINT AS signups,
       sum(total_subs + total_subs_ly)::BIGINT AS total_subs,
       sum(total_subs_payment + total_subs_payment_ly)::BIGINT AS total_subs_payment,
       sum(terminations + terminations_ly)::BIGINT AS terminations
FROM ${daily_report}
GROUP BY ALL
