WITH worth AS ${customer_months}, compared AS (
    SELECT calendar_month, coalesce(this.cents, 0) AS now, coalesce(previous.cents, 0) AS was,
           is_first
    FROM (SELECT *, calendar_month = min(calendar_month) OVER (PARTITION BY customer) AS is_first
          FROM worth) AS this
    FULL JOIN (SELECT * REPLACE ((calendar_month + INTERVAL 1 MONTH)::DATE AS calendar_month)
               FROM worth) AS previous USING (customer, calendar_month)
)
SELECT calendar_month,
       coalesce(sum(was), 0)::BIGINT AS opening_cents,
       sum(if(is_first, now, 0))::BIGINT AS new_cents,
       sum(if(was > 0 AND now > was, now - was, 0))::BIGINT AS expansion_cents,
       sum(if(now > 0 AND now < was, now - was, 0))::BIGINT AS contraction_cents,
       sum(if(now = 0, -was, 0))::BIGINT AS churn_cents,
       sum(if(was = 0 AND NOT is_first, now, 0))::BIGINT AS comeback_cents,
       coalesce(sum(now), 0)::BIGINT AS closing_cents,
       count(*) FILTER (now > 0) AS paying_customers
FROM (SELECT range::DATE AS calendar_month
      FROM range(DATE '2018-01-01', ${run_day}, INTERVAL 1 MONTH))
LEFT JOIN compared USING (calendar_month)
GROUP BY ALL
