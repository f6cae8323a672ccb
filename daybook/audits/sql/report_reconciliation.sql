WITH sides AS (
    SELECT calendar_date, channel, measure_name, this_year AS published, 0 AS draft
    FROM ${headline_measures}
    WHERE period = 'Current Year'
    UNION ALL
    SELECT calendar_date, channel, measure_name, 0, draft
    FROM ${draft_report_with_starts}
    UNPIVOT (
        draft FOR measure_name IN (sessions, signups, total_subs, total_subs_payment, terminations)
    )
    WHERE period = 'C'
)
SELECT date_trunc('month', calendar_date)::DATE AS calendar_month, channel, measure_name,
       sum(published)::BIGINT AS published_value, sum(draft)::BIGINT AS draft_value,
       sum(draft - published)::BIGINT AS difference
FROM sides
GROUP BY ALL
