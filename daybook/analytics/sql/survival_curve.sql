WITH lives AS (
    SELECT initial_plan, coalesce(end_day < DATE '2021-08-01', false) AS has_ended,
           (if(has_ended, end_day, DATE '2021-07-31') - start_day)::INT AS duration_days
    FROM ${agreement_spans}
    WHERE start_day < DATE '2021-08-01'
), steps AS (
    SELECT initial_plan, duration_days,
           (sum(count(*)) OVER (PARTITION BY initial_plan ORDER BY duration_days DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS censored
    FROM lives
    GROUP BY initial_plan, duration_days
)
SELECT *,
       product(1 - ended / at_risk) OVER (PARTITION BY initial_plan ORDER BY duration_days)
           AS survival
FROM steps
