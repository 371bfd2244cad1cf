-- Passes when the loaded event table holds events from 2026-11-20 on.
SELECT max(timestamp) >= TIMESTAMP_NTZ '2026-11-20 00:00:00' AS ok
FROM mail_events
