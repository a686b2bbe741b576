-- Current address per student and the number of other addresses it had.
SELECT student_id, arg_max(address, line_no) AS address, max(line_no) AS line_no,
       arg_max(created_at, line_no) AS created_at, count(DISTINCT address) - 1 AS superseded
FROM student_accounts GROUP BY student_id
