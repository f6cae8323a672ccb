-- Every day of the daily report's current period on 2021-08-01.
SELECT day::DATE AS calendar_date
FROM generate_series(DATE '2018-01-01', DATE '2021-07-31', INTERVAL 1 DAY) days(day)
