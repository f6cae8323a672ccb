WITH days AS (
    SELECT dim_subscription_key,
           unnest(range(subscription_start_date::DATE, least(termination_date::DATE, ${run_day}),
                        INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT * FROM subscriptions)
), covered AS (
    SELECT days.dim_subscription_key, day, count(invoice_id) AS cover
    FROM days LEFT JOIN ${paid_invoices} AS paid
      ON days.dim_subscription_key = paid.dim_subscription_key
     AND day >= service_start AND day < service_end
    GROUP BY ALL HAVING cover <> 1
), runs AS (
    SELECT *, if(cover = 0, 'unpaid', 'paid_twice') AS fault,
           day - (row_number() OVER (PARTITION BY dim_subscription_key, cover = 0 ORDER BY day))::INT
               AS run
    FROM covered
)
SELECT dim_subscription_key, min(day) AS first_day, max(day) AS last_day, fault,
       max(cover) AS max_cover
FROM runs GROUP BY dim_subscription_key, fault, run
