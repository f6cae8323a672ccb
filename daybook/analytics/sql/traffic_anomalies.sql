WITH daily AS (
    SELECT date_aest, geonetwork_country AS country, count(DISTINCT sessionid) AS seen
    FROM web_sessions GROUP BY ALL
), examined AS (
    SELECT *, unnest(range(9))::INT AS weeks_back
    FROM ${reported_days} days, (SELECT DISTINCT geonetwork_country FROM web_sessions)
), scored AS (
    SELECT calendar_date, geonetwork_country,
           max(coalesce(seen, 0)) FILTER (weeks_back = 0) AS sessions,
           median(coalesce(seen, 0)) FILTER (weeks_back > 0) AS expected,
           (sessions - expected) / sqrt(expected + 1) AS score
    FROM examined
    LEFT JOIN daily ON date_aest = calendar_date - 7 * weeks_back
                   AND country IS NOT DISTINCT FROM geonetwork_country
    GROUP BY calendar_date, geonetwork_country
)
SELECT *, if(score > 0, 'spike', 'drop') AS direction FROM scored WHERE abs(score) >= 3
