WITH reported AS (
    SELECT dim_subscription_key,
           if(dim_date_key BETWEEN 10000000 AND 99999999,
              try_strptime(dim_date_key::VARCHAR, '%Y%m%d')::DATE, NULL) AS day,
           row_number() OVER (PARTITION BY dim_subscription_key, dim_date_key) AS place
    FROM (SELECT DISTINCT * EXCLUDE loaded_at FROM subscription_transactions)
), billed AS (
    SELECT dim_subscription_key, service_start AS day,
           row_number() OVER (PARTITION BY dim_subscription_key, service_start) AS place
    FROM (SELECT * FROM invoices
          QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY version_id DESC) = 1)
)
SELECT date_trunc('month', day)::DATE AS invoice_month,
       count(reported.place + billed.place) AS in_both,
       count(*) FILTER (billed.place IS NULL) AS only_in_warehouse,
       count(*) FILTER (reported.place IS NULL) AS only_in_billing
FROM reported FULL JOIN billed USING (dim_subscription_key, day, place)
GROUP BY ALL
