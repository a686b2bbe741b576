-- Policy parameters per entitled student.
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
SELECT address, (SELECT coalesce(list_sort(list(address)), []) FROM shops) AS receivers, raw_cap AS cap FROM ent WHERE status = 'ok'
