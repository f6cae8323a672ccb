WITH billed AS (
    SELECT coalesce('user ' || user_id, 'key ' || dim_subscription_key, 'no key') AS customer,
           amount_cents * 30 // (service_end - service_start) AS rate, service_start, service_end
    FROM ${paid_invoices}
    LEFT JOIN (SELECT DISTINCT * FROM subscription_owners) USING (dim_subscription_key)
)
SELECT customer, first_day::DATE AS calendar_month, sum(rate) AS cents
FROM billed,
     generate_series(date_trunc('month', service_start), service_end, INTERVAL 1 MONTH)
         AS served(first_day)
WHERE last_day(first_day) < service_end
GROUP BY ALL HAVING cents > 0
