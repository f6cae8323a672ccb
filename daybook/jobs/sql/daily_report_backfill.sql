WITH snapshots AS (
    FROM ${report_snapshot 2020-12-31}
    UNION ALL FROM ${report_snapshot 2021-01-01}
    UNION ALL FROM ${report_snapshot 2021-08-01}
)
SELECT last_date + 1 AS run_day, period, count(*) AS report_rows,
       min(calendar_date) AS min_calendar_date, max(calendar_date) AS max_calendar_date,
       sum(sessions + sessions_ly)::BIGINT AS sessions,
       sum(signups + signups_ly)::BIGINT AS signups,
       sum(total_subs + total_subs_ly)::BIGINT AS total_subs,
       sum(total_subs_payment + total_subs_payment_ly)::BIGINT AS total_subs_payment,
       sum(terminations + terminations_ly)::BIGINT AS terminations
FROM snapshots
GROUP BY ALL
