-- Voucher spending by typed class name, trimmed and upper-cased.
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
, c AS (
    SELECT *, CASE WHEN starts_with(note, 'Class Name: ') AND regexp_replace(note[13:], '^\s+|\s+$', '', 'g') <> ''
                   THEN upper(regexp_replace(note[13:], '^\s+|\s+$', '', 'g')) END AS class FROM v
)
SELECT class, count(*) AS payments, CAST(sum(amount) AS BIGINT) AS total, count(DISTINCT sender) AS students FROM c GROUP BY class
