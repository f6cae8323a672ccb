-- The agreements that `churn_risk` scores, and whether they ended in time.
SELECT agreement_key, coalesce(end_day <= DATE '2021-07-29', false) AS churned
FROM ${agreement_spans}
WHERE start_day < DATE '2021-05-01' AND (end_day IS NULL OR end_day >= DATE '2021-05-01')
