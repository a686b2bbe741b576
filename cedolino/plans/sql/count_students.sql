-- Distinct students, lines and repeated students per school year.
WITH per AS (SELECT school_year, student_id, count(*) AS n FROM roster GROUP BY school_year, student_id)
SELECT school_year, count(*) AS students, CAST(sum(n) AS BIGINT) AS lines, count(*) FILTER (WHERE n > 1) AS repeated
FROM per GROUP BY school_year
