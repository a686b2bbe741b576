-- Students funded before 2026-12-01 with no bookshop payment before it.
WITH last_tariff AS (
    SELECT grade, arg_max(tariff, line_no) AS tariff FROM tariffs WHERE school_year = 2627 GROUP BY grade
),
caps AS (
    SELECT grade,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+)', 1) || rpad(coalesce(regexp_extract(t, '\.([0-9]+)$', 1), ''), 6, '0')[1:6] AS BIGINT) END AS cap
    FROM (SELECT grade, regexp_replace(tariff, '^\s+|\s+$', '', 'g') AS t FROM last_tariff)
),
students AS (
    SELECT student_id, arg_max(grade, line_no) AS grade, arg_max(school_code, line_no) AS school_code
    FROM roster WHERE school_year = 2627 GROUP BY student_id
),
cur AS (SELECT student_id, arg_max(address, line_no) AS address FROM student_accounts GROUP BY student_id),
ent AS (
    SELECT 2627 AS school_year, s.student_id, s.grade, s.school_code, c.address,
           CASE WHEN k.cap IS NULL THEN 'no_tariff' WHEN c.address IS NULL THEN 'no_account' ELSE 'ok' END AS status,
           k.cap AS raw_cap
    FROM students s LEFT JOIN caps k ON k.grade = s.grade LEFT JOIN cur c ON c.student_id = s.student_id
),
council AS (SELECT min(sender) AS address FROM submissions WHERE origin = 'funding' AND sender IS NOT NULL),
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL),
tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
cpay AS (
    SELECT txn_id, payment.receiver AS receiver, payment.amount AS amount, round_time FROM tx
    WHERE tx_type = 'pay' AND sender IN (SELECT sender FROM submissions WHERE origin = 'funding')
),
funded AS (SELECT receiver AS address, CAST(sum(amount) AS BIGINT) AS funded, count(*) AS transfers FROM cpay WHERE receiver IS NOT NULL GROUP BY receiver),
instr AS (SELECT student_id, address AS receiver, raw_cap + 110000 AS amount, CAST(1000 AS BIGINT) AS fee FROM ent WHERE status = 'ok')
, f2 AS (SELECT receiver AS address, CAST(sum(amount) AS BIGINT) AS funded, min(round_time) AS first_funded FROM cpay WHERE round_time < 1796083200 AND receiver IS NOT NULL GROUP BY receiver),
active AS (SELECT DISTINCT sender AS address FROM tx WHERE tx_type = 'pay' AND round_time < 1796083200 AND payment.receiver IN (SELECT address FROM shops))
SELECT e.student_id, e.address, e.school_code, e.grade, f2.funded, f2.first_funded
FROM ent e JOIN f2 ON f2.address = e.address
WHERE e.address NOT IN (SELECT address FROM active WHERE address IS NOT NULL)
