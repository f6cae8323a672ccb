-- The daily report with one row per report row and headline measure.
SELECT period, calendar_date, channel, geonetwork_country, measure_name, this_year, last_year
FROM ${daily_report}
UNPIVOT ((this_year, last_year) FOR measure_name IN (
    (sessions, sessions_ly) AS 'sessions',
    (signups, signups_ly) AS 'signups',
    (total_subs, total_subs_ly) AS 'total_subs',
    (total_subs_payment, total_subs_payment_ly) AS 'total_subs_payment',
    (terminations, terminations_ly) AS 'terminations'
))
