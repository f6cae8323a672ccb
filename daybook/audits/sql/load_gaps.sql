WITH arrivals(table_name, loaded_at) AS (
    SELECT 'web_sessions', loaded_at FROM web_sessions
    UNION ALL SELECT 'session_channels', loaded_at FROM session_channels
    UNION ALL SELECT 'signups', loaded_at FROM signups
    UNION ALL SELECT 'subscription_transactions', loaded_at FROM subscription_transactions
), loads AS (
    SELECT table_name, date_trunc('hour', loaded_at) AS load_hour, count(*) AS row_count
    FROM arrivals GROUP BY ALL
)
SELECT table_name, (load_hour + INTERVAL 1 HOUR)::DATE AS first_day,
       hour(load_hour + INTERVAL 1 HOUR)::INT AS first_hour,
       coalesce(date_diff('hour', load_hour, lead(load_hour) OVER timeline) - 1,
                date_diff('hour', load_hour, max(load_hour) OVER ()))::INT AS silent_hours,
       silent_hours * sum(row_count) OVER (timeline RANGE INTERVAL 167 HOUR PRECEDING) / 168
           AS expected_rows
FROM loads
WINDOW timeline AS (PARTITION BY table_name ORDER BY load_hour)
QUALIFY silent_hours >= 6
