-- Register rows (defaults) whose transaction first landed after 2026-10-05 00:00:00 UTC.
WITH first_landing AS (SELECT txn_id, min(landed_at) AS landed_at FROM ledger GROUP BY txn_id),
tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
council AS (SELECT DISTINCT sender AS address FROM submissions WHERE origin = 'funding' AND sender IS NOT NULL),
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL),
cur AS (SELECT student_id, arg_max(address, line_no) AS address FROM student_accounts GROUP BY student_id),
pays AS (
    SELECT tx.txn_id, round_time, sender, payment.amount AS amount
    FROM tx JOIN first_landing f ON f.txn_id = tx.txn_id
    WHERE tx_type = 'pay'
      AND round_time >= 1788220800 AND round_time < 1790812800
      AND sender IS NOT NULL
      AND sender NOT IN (SELECT address FROM council)
      AND (sender IN (SELECT address FROM shops) OR payment.receiver IN (SELECT address FROM shops))
      AND epoch(f.landed_at) > 1791158400
)
SELECT r.school_year, r.student_id, r.grade, r.school_code, p.txn_id,
       strftime(make_timestamp(p.round_time * 1000000), '%a %b ')
         || lpad(CAST(day(make_timestamp(p.round_time * 1000000)) AS VARCHAR), 2, ' ')
         || strftime(make_timestamp(p.round_time * 1000000), ' %H:%M:%S %Y') AS txn_date,
       p.amount
FROM pays p
JOIN cur c ON c.address = p.sender
JOIN roster r ON r.student_id = c.student_id AND r.school_year = 2627
