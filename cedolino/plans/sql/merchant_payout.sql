-- Voucher payments received per bookshop in [2026-09-01, 2027-07-01) UTC.
WITH tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL),
cur AS (SELECT DISTINCT arg_max(address, line_no) AS address FROM student_accounts GROUP BY student_id)
SELECT payment.receiver AS merchant, count(*) AS payments, CAST(coalesce(sum(payment.amount), 0) AS BIGINT) AS total,
       count(DISTINCT sender) AS students
FROM tx
WHERE tx_type = 'pay' AND round_time >= 1788220800 AND round_time < 1814400000
  AND sender IN (SELECT address FROM cur) AND payment.receiver IN (SELECT address FROM shops)
GROUP BY payment.receiver
