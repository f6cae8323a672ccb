SELECT (signup_date + to_years(years))::DATE AS calendar_date,
       hour(signup_date)::INT AS hour_of_day,
       count(DISTINCT user_id) FILTER (years = 0) AS signups,
       count(DISTINCT user_id) FILTER (years = 1) AS signups_ly
FROM (SELECT *, unnest([0, 1]) AS years FROM signups)
WHERE signup_date IS NOT NULL
GROUP BY ALL
