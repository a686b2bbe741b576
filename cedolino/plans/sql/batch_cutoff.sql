-- Funding runs cut at their first unconfirmed transfer.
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
, f AS (SELECT * FROM conf WHERE origin = 'funding'),
cut AS (SELECT batch_id, min(seq) AS cut FROM f WHERE status <> 'confirmed' GROUP BY batch_id)
SELECT f.batch_id, f.seq, f.txn_id, f.receiver, f.amount,
       CASE WHEN c.cut IS NULL OR f.seq < c.cut THEN 'confirmed' WHEN f.seq = c.cut THEN 'failed' ELSE 'not_attempted' END AS status
FROM f LEFT JOIN cut c ON c.batch_id IS NOT DISTINCT FROM f.batch_id
