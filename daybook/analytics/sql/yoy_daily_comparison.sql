SELECT calendar_date, channel, measure_name,
       sum(this_year)::BIGINT AS current_value, sum(last_year)::BIGINT AS last_year_value,
       (current_value - last_year_value) / nullif(last_year_value, 0) AS growth
FROM ${headline_measures}
WHERE calendar_date BETWEEN DATE '2020-01-01' AND DATE '2021-07-31'
GROUP BY calendar_date, channel, measure_name
