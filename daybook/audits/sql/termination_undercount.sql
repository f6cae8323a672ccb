WITH alike AS (
    SELECT * EXCLUDE (platform_group), count(*) AS copies FROM ${daily_terminations} GROUP BY ALL
)
SELECT period, date_trunc('month', calendar_date)::DATE AS calendar_month,
       sum(terminations * copies)::BIGINT AS all_terminations,
       count(*) FILTER (copies = 2) AS collisions,
       sum(terminations * (copies - 1))::BIGINT AS lost_terminations,
       sum(terminations)::BIGINT AS reported_terminations
FROM alike
GROUP BY ALL
