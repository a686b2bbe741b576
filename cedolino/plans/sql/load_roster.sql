-- One roster listing per (school_year, student_id), last line wins.
SELECT school_year, student_id, arg_max(grade, line_no) AS grade, arg_max(school_code, line_no) AS school_code,
       min(line_no) AS first_line, count(*) AS lines
FROM roster GROUP BY school_year, student_id
