-- Per bookshop and UTC month: voucher payments (from current student addresses) and other payments.
WITH tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL),
cur AS (SELECT DISTINCT arg_max(address, line_no) AS address FROM student_accounts GROUP BY student_id),
p AS (
    SELECT payment.receiver AS merchant, CAST(date_trunc('month', CAST(make_timestamp(round_time * 1000000) AS DATE)) AS DATE) AS month,
           sender, payment.amount AS amount, coalesce(sender IN (SELECT address FROM cur), false) AS voucher
    FROM tx WHERE tx_type = 'pay' AND payment.receiver IN (SELECT address FROM shops)
)
SELECT merchant, month, count(*) FILTER (WHERE voucher) AS voucher_payments,
       CAST(coalesce(sum(amount) FILTER (WHERE voucher), 0) AS BIGINT) AS voucher_total,
       count(DISTINCT sender) FILTER (WHERE voucher) AS students,
       count(*) FILTER (WHERE NOT voucher) AS other_payments,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT voucher), 0) AS BIGINT) AS other_total
FROM p GROUP BY merchant, month
