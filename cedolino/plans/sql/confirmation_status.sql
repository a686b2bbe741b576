-- Submission status: rejected, confirmed within 4 rounds, or timed out.
WITH subs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY submitted_at) AS rn FROM submissions
    ) WHERE rn = 1
),
conf AS (
    SELECT s.txn_id, s.origin, s.batch_id, s.seq, s.submitted_round, s.receiver, s.amount,
           (SELECT min(l.round) FROM ledger l WHERE l.txn_id = s.txn_id) AS confirmed_round,
           CASE WHEN s.error IS NOT NULL THEN 'rejected'
                WHEN EXISTS (SELECT 1 FROM ledger l WHERE l.txn_id = s.txn_id AND l.round BETWEEN s.submitted_round AND s.submitted_round + 4) THEN 'confirmed'
                ELSE 'timed_out' END AS status
    FROM subs s
)
SELECT txn_id, origin, batch_id, seq, submitted_round, confirmed_round, status FROM conf
