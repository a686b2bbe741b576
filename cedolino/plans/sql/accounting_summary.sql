-- Accounting summary for [2026-09-01, 2026-10-01) UTC and school year 2627.
WITH tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
council AS (SELECT DISTINCT sender AS address FROM submissions WHERE origin = 'funding' AND sender IS NOT NULL),
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL),
cur AS (SELECT student_id, arg_max(address, line_no) AS address FROM student_accounts GROUP BY student_id),
pays AS (
    SELECT txn_id, round_time, sender, payment.receiver AS receiver, payment.amount AS amount
    FROM tx
    WHERE tx_type = 'pay'
      AND round_time >= 1788220800 AND round_time < 1790812800
      AND sender IS NOT NULL
      AND sender NOT IN (SELECT address FROM council)
      AND (sender IN (SELECT address FROM shops) OR payment.receiver IN (SELECT address FROM shops))
)
SELECT r.school_year, p.receiver AS merchant, r.school_code, r.grade, p.amount, p.txn_id
FROM pays p
JOIN cur c ON c.address = p.sender
JOIN roster r ON r.student_id = c.student_id AND r.school_year = 2627
ORDER BY merchant NULLS FIRST, school_code NULLS FIRST, grade NULLS FIRST, txn_id NULLS FIRST
