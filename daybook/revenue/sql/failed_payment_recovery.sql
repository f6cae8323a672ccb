WITH failures AS (
    SELECT invoice_id, date_trunc('month', min(loaded_at))::DATE AS failure_month
    FROM invoices WHERE status = 'failed' GROUP BY ALL
), newest AS (
    SELECT invoice_id, status, greatest(amount_cents, 0) AS cents FROM invoices
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY version_id DESC) = 1
)
SELECT failure_month, count(*) AS failed_invoices,
       count(*) FILTER (status = 'paid') AS recovered_invoices,
       sum(cents)::BIGINT AS failed_cents,
       sum(if(status = 'paid', cents, 0))::BIGINT AS recovered_cents,
       recovered_cents / nullif(failed_cents, 0) AS recovery_rate
FROM failures JOIN newest USING (invoice_id)
GROUP BY failure_month
