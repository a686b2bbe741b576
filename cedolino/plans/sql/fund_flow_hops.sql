-- Fewest payment hops from the council to every reachable address.
WITH RECURSIVE tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
edges AS (
    SELECT DISTINCT sender AS src, payment.receiver AS dst FROM tx
    WHERE tx_type = 'pay' AND payment.amount > 0 AND sender IS NOT NULL AND payment.receiver IS NOT NULL
),
walk(address, hops) USING KEY (address) AS (
    SELECT DISTINCT sender, 0 FROM submissions WHERE origin = 'funding' AND sender IS NOT NULL
    UNION
    SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.address
    WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.address = e.dst AND r.hops <= w.hops + 1)
)
SELECT address, CAST(min(hops) AS INTEGER) AS hops, address IN (SELECT address FROM merchants WHERE address IS NOT NULL) AS is_merchant
FROM walk GROUP BY address
