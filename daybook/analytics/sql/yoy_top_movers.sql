WITH segments AS (
    SELECT date_trunc('month', calendar_date)::DATE AS calendar_month,
           channel, geonetwork_country, initial_plan,
           sum(if(period = 'Current Year', total_subs, 0))::BIGINT AS starts,
           sum(if(period = 'Last Year', total_subs, 0))::BIGINT AS starts_ly
    FROM ${daily_starts}
    WHERE calendar_date BETWEEN DATE '2020-01-01' AND DATE '2021-07-31'
    GROUP BY ALL
)
SELECT calendar_month, if(starts > starts_ly, 'gain', 'loss') AS direction,
       (row_number() OVER (
           PARTITION BY calendar_month, direction
           ORDER BY abs(starts - starts_ly) DESC,
                    channel NULLS LAST, geonetwork_country NULLS LAST, initial_plan NULLS LAST
       ))::INT AS mover_rank,
       channel, geonetwork_country, initial_plan, starts, starts_ly,
       starts - starts_ly AS difference
FROM segments
WHERE starts <> starts_ly
QUALIFY mover_rank <= 10
