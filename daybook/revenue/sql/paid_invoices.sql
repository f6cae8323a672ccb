SELECT * FROM (
    SELECT * FROM invoices
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY version_id DESC) = 1
)
WHERE status = 'paid' AND amount_cents >= 0 AND service_end > service_start
