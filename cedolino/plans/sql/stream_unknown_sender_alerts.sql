-- Bookshop payments from an address that is no student's current voucher, over the whole ledger.
WITH good AS (
    SELECT * FROM ledger WHERE regexp_full_match(txn_id, '[A-Z2-7]{52}') AND tx_type IS NOT NULL
),
tx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM good) WHERE rn = 1),
council AS (SELECT DISTINCT sender AS address FROM submissions WHERE origin = 'funding' AND sender IS NOT NULL),
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL),
cur AS (SELECT DISTINCT arg_max(address, line_no) AS address FROM student_accounts GROUP BY student_id)
SELECT txn_id, sender, payment.receiver AS receiver, payment.amount AS amount, round_time
FROM tx
WHERE tx_type = 'pay'
  AND (sender IN (SELECT address FROM shops) OR payment.receiver IN (SELECT address FROM shops))
  AND (sender IS NULL OR (sender NOT IN (SELECT address FROM council) AND sender NOT IN (SELECT address FROM shops)
                          AND sender NOT IN (SELECT address FROM cur)))
