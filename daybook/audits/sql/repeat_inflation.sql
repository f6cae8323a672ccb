WITH without_repeats AS (
    WITH web_sessions AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM web_sessions),
         session_channels AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM session_channels),
         signups AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM signups),
         subscriptions AS (SELECT DISTINCT * FROM subscriptions),
         channels AS (SELECT DISTINCT * FROM channels),
         geo_networks AS (SELECT DISTINCT * FROM geo_networks)
    FROM ${headline_measures}
), sides AS (
    SELECT *, true AS is_reported FROM ${headline_measures}
    UNION ALL SELECT *, false FROM without_repeats
)
SELECT date_trunc('month', calendar_date)::DATE AS calendar_month, measure_name,
       sum(if(is_reported, this_year, 0))::BIGINT AS reported_value,
       sum(if(is_reported, 0, this_year))::BIGINT AS value_without_repeats,
       (reported_value - value_without_repeats) / nullif(value_without_repeats, 0) AS inflation
FROM sides
WHERE period = 'Current Year'
GROUP BY calendar_month, measure_name
