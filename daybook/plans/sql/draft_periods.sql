-- The two periods of the draft report, and how far each moves a row.
SELECT * FROM (VALUES ('C', INTERVAL 0 YEAR), ('L', INTERVAL 1 YEAR)) AS periods(period, shift)
