-- Balance per address over the whole ledger.
WITH tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
legs AS (
    SELECT txn_id, round, round_time, sender AS address,
           CASE WHEN tx_type = 'pay' THEN -(coalesce(payment.amount, 0) + coalesce(fee, 0)) ELSE -coalesce(fee, 0) END AS delta
    FROM tx WHERE sender IS NOT NULL
    UNION ALL
    SELECT txn_id, round, round_time, payment.receiver, coalesce(payment.amount, 0)
    FROM tx WHERE tx_type = 'pay' AND payment.receiver IS NOT NULL
)
SELECT address, CAST(sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS BIGINT) AS received,
       CAST(-sum(CASE WHEN delta < 0 THEN delta ELSE 0 END) AS BIGINT) AS sent,
       CAST(sum(delta) AS BIGINT) AS balance, count(DISTINCT txn_id) AS txns
FROM legs GROUP BY address
