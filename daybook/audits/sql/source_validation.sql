WITH declared AS (
    SELECT 'web_sessions' AS table_name, * FROM (DESCRIBE web_sessions)
    UNION ALL SELECT 'session_channels', * FROM (DESCRIBE session_channels)
    UNION ALL SELECT 'signups', * FROM (DESCRIBE signups)
    UNION ALL SELECT 'subscriptions', * FROM (DESCRIBE subscriptions)
    UNION ALL SELECT 'subscription_transactions', * FROM (DESCRIBE subscription_transactions)
    UNION ALL SELECT 'channels', * FROM (DESCRIBE channels)
    UNION ALL SELECT 'geo_networks', * FROM (DESCRIBE geo_networks)
    UNION ALL SELECT 'coupons', * FROM (DESCRIBE coupons)
), cells AS (
    SELECT 'web_sessions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM web_sessions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'session_channels' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM session_channels)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'signups' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM signups)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'subscriptions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM subscriptions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'subscription_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM subscription_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'channels' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM channels)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'geo_networks' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM geo_networks)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'coupons' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM coupons)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(cells.column_name) AS row_count,
       row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       count(cell) FILTER (
           CASE WHEN column_name IN ('date_key', 'dim_date_key')
                THEN NOT regexp_full_match(cell, '[0-9]{8}') OR try_strptime(cell, '%Y%m%d') IS NULL
                ELSE regexp_full_match(cell, ' *') END
       ) AS invalid_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
