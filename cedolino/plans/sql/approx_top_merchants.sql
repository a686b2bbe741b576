-- Bookshops with at least 1% of a month's voucher payments.
WITH tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL),
cur AS (SELECT DISTINCT arg_max(address, line_no) AS address FROM student_accounts GROUP BY student_id),
v AS (
    SELECT txn_id, sender, payment.receiver AS receiver, payment.amount AS amount, round_time, note FROM tx
    WHERE tx_type = 'pay' AND sender IN (SELECT address FROM cur) AND payment.receiver IN (SELECT address FROM shops)
)
, c AS (SELECT date_trunc('month', CAST(make_timestamp(round_time * 1000000) AS DATE)) AS month, receiver AS merchant, count(*) AS payments FROM v GROUP BY ALL),
n AS (SELECT month, sum(payments) AS n FROM c GROUP BY month)
SELECT CAST(c.month AS DATE) AS month, c.merchant, c.payments FROM c JOIN n USING (month) WHERE c.payments >= 0.01 * n.n
