WITH observed AS (
    SELECT date_trunc('month', start_day)::DATE AS cohort_month, end_day,
           unnest(range(date_diff('month', start_day, DATE '2021-08-01')))::INT AS months_since
    FROM ${agreement_spans}
)
SELECT cohort_month, months_since, count(*) AS cohort_size,
       count(*) FILTER (
           end_day IS NULL OR end_day > last_day(cohort_month + to_months(months_since))
       ) AS retained,
       retained / cohort_size AS retention
FROM observed
GROUP BY cohort_month, months_since
