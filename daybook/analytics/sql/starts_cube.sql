WITH cells AS (
    SELECT date_trunc('month', calendar_date)::DATE AS calendar_month,
           grouping(channel, geonetwork_country, initial_plan, coupon_type_first_invoice)::INT
               AS rolled_up,
           channel, geonetwork_country, initial_plan, coupon_type_first_invoice,
           ifnull(sum(COLUMNS('_subs(_annual)?$')), 0)::BIGINT
    FROM ${daily_starts}
    WHERE period = 'Current Year'
    GROUP BY calendar_month,
             CUBE (channel, geonetwork_country, initial_plan, coupon_type_first_invoice)
)
SELECT *, total_subs_annual / total_subs AS annual_share FROM cells
