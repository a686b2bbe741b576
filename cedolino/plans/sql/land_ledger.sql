-- Landed transactions: earliest copy per txn_id, malformed rows left out, with the UTC day of the round.
WITH good AS (
    SELECT * FROM ledger WHERE regexp_full_match(txn_id, '[A-Z2-7]{52}') AND tx_type IS NOT NULL
),
tx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM good) WHERE rn = 1)
SELECT txn_id, round, round_time, tx_type, sender, fee, note, payment.amount AS amount, payment.receiver AS receiver,
       payment.close_remainder_to AS close_to, rekey_to, landed_at, CAST(make_timestamp(round_time * 1000000) AS DATE) AS day
FROM tx
