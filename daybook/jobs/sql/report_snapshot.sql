-- The daily report over the rows that had been loaded when its run day began.
WITH web_sessions AS (FROM web_sessions WHERE loaded_at < ${run_day}),
     session_channels AS (FROM session_channels WHERE loaded_at < ${run_day}),
     signups AS (FROM signups WHERE loaded_at < ${run_day}),
     subscription_transactions AS (FROM subscription_transactions WHERE loaded_at < ${run_day})
FROM ${daily_report}
