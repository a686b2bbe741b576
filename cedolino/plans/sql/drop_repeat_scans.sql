-- Scans not repeating the previous scan's code in the same session (by scanned_at, then scan_id).
WITH s AS (SELECT DISTINCT ON (scan_id) * FROM scans),
p AS (SELECT *, lag(payload) OVER (PARTITION BY session_id ORDER BY scanned_at, scan_id) AS prev FROM s)
SELECT scan_id, session_id, terminal_id, scanned_at, payload FROM p WHERE prev IS NULL OR prev <> payload
