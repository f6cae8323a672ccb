SELECT calendar_date, initial_plan,
       count(*) FILTER (start_day = calendar_date) AS started,
       count(*) FILTER (end_day = calendar_date) AS ended,
       started - ended AS net_adds,
       count(*) FILTER (start_day <= calendar_date AND (end_day IS NULL OR end_day > calendar_date))
           AS active
FROM ${agreement_spans} agreements, ${reported_days} days
GROUP BY calendar_date, initial_plan
