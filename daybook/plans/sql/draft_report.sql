-- The standing start window is empty, which leaves every row but the start rows.
SELECT * FROM ${draft_report_with_starts}
WHERE total_subs = 0 AND total_subs_ly = 0
