-- Council overview per school and grade for students entitled in 2627.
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
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL)
,
tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
funded AS (
    SELECT payment.receiver AS address, sum(payment.amount) AS funded FROM tx
    WHERE tx_type = 'pay' AND sender IN (SELECT sender FROM submissions WHERE origin = 'funding') GROUP BY 1
),
spent AS (
    SELECT sender AS address, sum(payment.amount) AS spent, count(*) AS n FROM tx
    WHERE tx_type = 'pay' AND payment.receiver IN (SELECT address FROM shops) GROUP BY 1
)
SELECT e.school_code, e.grade, count(*) AS students, CAST(sum(e.raw_cap) AS BIGINT) AS granted,
       CAST(coalesce(sum(f.funded), 0) AS BIGINT) AS funded, CAST(coalesce(sum(s.spent), 0) AS BIGINT) AS spent,
       count(*) FILTER (WHERE s.n > 0) AS payers
FROM ent e LEFT JOIN funded f ON f.address = e.address LEFT JOIN spent s ON s.address = e.address
WHERE e.status = 'ok' GROUP BY e.school_code, e.grade
