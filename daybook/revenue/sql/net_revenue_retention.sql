WITH cohorts AS (
    SELECT cohort_month, date_diff('month', cohort_month, calendar_month) AS months_since,
           sum(cents) AS cents
    FROM (SELECT *, min(calendar_month) OVER (PARTITION BY customer) AS cohort_month
          FROM ${customer_months})
    GROUP BY ALL
), triangle AS (
    SELECT cohort_month, cents AS first_cents,
           unnest(range(date_diff('month', cohort_month, ${run_day}))) AS months_since
    FROM cohorts WHERE cohorts.months_since = 0
)
SELECT cohort_month, months_since::INT AS months_since,
       coalesce(cents, 0)::BIGINT AS recurring_cents, recurring_cents / first_cents AS retention
FROM triangle LEFT JOIN cohorts USING (cohort_month, months_since)
