-- The year's register rolled up by school, grade and month.
WITH tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
council AS (SELECT DISTINCT sender AS address FROM submissions WHERE origin = 'funding' AND sender IS NOT NULL),
shops AS (SELECT DISTINCT address FROM merchants WHERE address IS NOT NULL),
cur AS (SELECT student_id, arg_max(address, line_no) AS address FROM student_accounts GROUP BY student_id),
pays AS (
    SELECT txn_id, round_time, sender, payment.receiver AS receiver, payment.amount AS amount
    FROM tx
    WHERE tx_type = 'pay'
      AND round_time >= 1788220800 AND round_time < 1814400000
      AND sender IS NOT NULL
      AND sender NOT IN (SELECT address FROM council)
      AND (sender IN (SELECT address FROM shops) OR payment.receiver IN (SELECT address FROM shops))
),
rows AS (
SELECT r.school_code, r.grade, CAST(date_trunc('month', CAST(make_timestamp(p.round_time * 1000000) AS DATE)) AS DATE) AS month, p.amount
FROM pays p JOIN cur c ON c.address = p.sender JOIN roster r ON r.student_id = c.student_id AND r.school_year = 2627

)
SELECT CASE grouping(school_code, grade, month) WHEN 0 THEN 'month' WHEN 1 THEN 'grade' WHEN 3 THEN 'school' ELSE 'all' END AS level,
       school_code, grade, month, count(*) AS payments, CAST(sum(amount) AS BIGINT) AS total
FROM rows GROUP BY ROLLUP (school_code, grade, month)
