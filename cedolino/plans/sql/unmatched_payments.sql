-- Bookshop payments in [2026-09-01, 2026-10-01) UTC that give no register row for 2627.
WITH tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
council AS (SELECT DISTINCT sender AS address FROM submissions WHERE origin = 'funding' AND sender IS NOT NULL),
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL),
cur AS (SELECT student_id, arg_max(address, line_no) AS address FROM student_accounts GROUP BY student_id),
owners AS (
    SELECT c.address AS sender, min(c.student_id) AS student_id,
           bool_or(c.student_id IN (SELECT student_id FROM roster WHERE school_year = 2627)) AS listed
    FROM cur c WHERE c.address IS NOT NULL GROUP BY c.address
),
pays AS (
    SELECT txn_id, round_time, sender, payment.receiver AS receiver, payment.amount AS amount
    FROM tx
    WHERE tx_type = 'pay'
      AND round_time >= 1788220800 AND round_time < 1790812800
      AND (sender IS NULL OR sender NOT IN (SELECT address FROM council))
      AND (sender IS NULL OR sender NOT IN (SELECT address FROM shops))
      AND (sender IN (SELECT address FROM shops) OR payment.receiver IN (SELECT address FROM shops))
)
SELECT p.txn_id, p.sender, p.receiver, p.amount, p.round_time, o.student_id,
       CASE WHEN o.student_id IS NULL THEN 'no_account' ELSE 'not_on_roster' END AS reason
FROM pays p LEFT JOIN owners o ON o.sender = p.sender
WHERE o.student_id IS NULL OR NOT o.listed
