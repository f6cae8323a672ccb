WITH spans AS (
    SELECT *, date_trunc(span_name, DATE '2021-07-31')::DATE AS span_start,
           calendar_date BETWEEN span_start AND DATE '2021-07-31' AS in_span
    FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS span_name
          FROM ${headline_measures})
)
SELECT span_name, span_start, channel, measure_name,
       sum(if(in_span, this_year, 0))::BIGINT AS current_value,
       sum(if(in_span, last_year, 0))::BIGINT AS last_year_value,
       (current_value - last_year_value) / nullif(last_year_value, 0) AS growth
FROM spans
GROUP BY span_name, span_start, channel, measure_name
