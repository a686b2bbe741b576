-- Voucher payments repeating the previous one (same sender, shop, amount) within 600 seconds.
WITH tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL),
cur AS (SELECT DISTINCT arg_max(address, line_no) AS address FROM student_accounts GROUP BY student_id),
v AS (
    SELECT txn_id, sender, payment.receiver AS receiver, payment.amount AS amount, round_time FROM tx
    WHERE tx_type = 'pay' AND sender IN (SELECT address FROM cur) AND payment.receiver IN (SELECT address FROM shops)
),
p AS (
    SELECT *, lag(txn_id) OVER w AS previous_txn_id, lag(amount) OVER w AS prev_amount, lag(round_time) OVER w AS prev_time
    FROM v WINDOW w AS (PARTITION BY sender, receiver ORDER BY round_time, txn_id)
)
SELECT txn_id, previous_txn_id, sender, receiver, amount, round_time - prev_time AS gap_seconds
FROM p WHERE previous_txn_id IS NOT NULL AND amount = prev_amount AND round_time - prev_time <= 600
