-- The days that each period of the daily report takes in, and how far it moves them.
SELECT period, to_years(years_moved) AS shift,
       make_date(year(${run_day}) - years_back, 1, 1) AS first_day,
       ${run_day} - days_back AS last_day,
       ${run_day} - termination_days_back AS last_termination_day
FROM (VALUES ('Current Year', 0, 3, 1, 1), ('Last Year', 1, 2, 180, 181))
    AS periods(period, years_moved, years_back, days_back, termination_days_back)
