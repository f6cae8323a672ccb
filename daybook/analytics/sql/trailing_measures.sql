WITH days AS ${reported_days},
totals AS (
    SELECT calendar_date, channel, measure_name, sum(this_year) AS total
    FROM ${headline_measures} measures JOIN days USING (calendar_date)
    WHERE period = 'Current Year'
    GROUP BY ALL
), filled AS (
    SELECT calendar_date, channel, measure_name, sum(total)::BIGINT AS day_value
    FROM (FROM totals
          UNION ALL
          SELECT *, 0 FROM days, (SELECT DISTINCT channel, measure_name FROM totals))
    GROUP BY ALL
), summed AS (
    SELECT *,
           (sum(day_value) OVER (series ROWS 6 PRECEDING))::BIGINT AS sum_7d,
           (sum(day_value) OVER (series ROWS 27 PRECEDING))::BIGINT AS sum_28d
    FROM filled
    WINDOW series AS (PARTITION BY channel, measure_name ORDER BY calendar_date)
)
SELECT *,
       lag(sum_28d, 364) OVER (PARTITION BY channel, measure_name ORDER BY calendar_date)
           AS sum_28d_year_before
FROM summed
