-- Per-merchant payments in [2026-09-01, 2026-10-01) UTC, council transfers removed.
WITH tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
council AS (SELECT DISTINCT sender AS address FROM submissions WHERE origin = 'funding' AND sender IS NOT NULL),
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL)
SELECT s.address AS merchant, t.sender, t.txn_id, t.payment.amount AS amount, t.payment.receiver AS receiver,
       strftime(make_timestamp(round_time * 1000000), '%a %b ')
         || lpad(CAST(day(make_timestamp(round_time * 1000000)) AS VARCHAR), 2, ' ')
         || strftime(make_timestamp(round_time * 1000000), ' %H:%M:%S %Y') AS txn_date
FROM tx t JOIN shops s ON t.sender = s.address OR t.payment.receiver = s.address
WHERE t.tx_type = 'pay'
  AND t.round_time >= 1788220800 AND t.round_time < 1790812800
  AND (t.sender IS NULL OR t.sender NOT IN (SELECT address FROM council))
