-- JSON receipt per confirmed submission and the round read back from it.
WITH s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY submitted_at) AS rn FROM submissions WHERE error IS NULL
    ) WHERE rn = 1
),
r AS (SELECT txn_id, min(round) AS confirmed_round FROM ledger GROUP BY txn_id),
j AS (
    SELECT s.txn_id, r.confirmed_round,
           CAST(json_object('confirmed-round', r.confirmed_round, 'txn-id', s.txn_id, 'sender', s.sender,
                            'receiver', s.receiver, 'amount', s.amount, 'fee', s.fee) AS VARCHAR) AS receipt
    FROM s JOIN r ON r.txn_id = s.txn_id
)
SELECT txn_id, confirmed_round, receipt, CAST(json_extract(receipt, '$."confirmed-round"') AS BIGINT) AS round_from_receipt FROM j
