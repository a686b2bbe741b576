-- How late ledger rows land after their round, per UTC day of the round.
SELECT CAST(make_timestamp(round_time * 1000000) AS DATE) AS day, count(*) AS rows, count(DISTINCT txn_id) AS transactions,
       count(*) - count(DISTINCT txn_id) AS copies,
       count(*) FILTER (WHERE CAST(floor(epoch_us(landed_at) / 1000000.0 - round_time) AS BIGINT) > 86400) AS late_rows,
       max(CAST(floor(epoch_us(landed_at) / 1000000.0 - round_time) AS BIGINT)) AS max_delay
FROM ledger GROUP BY 1
