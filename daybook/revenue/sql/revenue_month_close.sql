WITH months AS (
    SELECT range::DATE AS calendar_month, (range + INTERVAL 1 MONTH)::DATE AS next_month
    FROM range(DATE '2017-12-01', ${run_day}, INTERVAL 1 MONTH)
), seen AS (
    SELECT *, service_end - service_start AS days FROM months JOIN invoices ON loaded_at < next_month
    QUALIFY row_number() OVER (PARTITION BY calendar_month, invoice_id ORDER BY version_id DESC) = 1
), counted AS (
    SELECT calendar_month, amount_cents,
           amount_cents * least(greatest(next_month - service_start, 0), days) // days AS by_end,
           amount_cents * least(greatest(calendar_month - service_start, 0), days) // days AS by_start
    FROM seen WHERE status = 'paid' AND amount_cents >= 0 AND days > 0
), closes AS (
    SELECT calendar_month, coalesce(sum(amount_cents), 0) AS billed,
           coalesce(sum(by_end), 0) AS earned, coalesce(sum(by_start), 0) AS earned_earlier
    FROM months LEFT JOIN counted USING (calendar_month) GROUP BY ALL
)
SELECT calendar_month,
       (billed - lag(billed) OVER timeline)::BIGINT AS billed_cents,
       (earned - lag(earned) OVER timeline)::BIGINT AS recognized_cents,
       (earned_earlier - lag(earned) OVER timeline)::BIGINT AS catch_up_cents,
       (billed - earned)::BIGINT AS deferred_cents
FROM closes
WINDOW timeline AS (ORDER BY calendar_month)
QUALIFY calendar_month >= DATE '2018-01-01'
