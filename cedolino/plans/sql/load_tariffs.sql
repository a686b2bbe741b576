-- Current grant per (school_year, grade): last line wins; whole-unit text to exact micro-units.
WITH last AS (
    SELECT school_year, grade, arg_max(tariff, line_no) AS tariff, arg_max(tariff_reduced, line_no) AS tariff_reduced,
           max(line_no) AS line_no
    FROM tariffs GROUP BY school_year, grade
),
parsed AS (
    SELECT *, regexp_replace(tariff, '^\s+|\s+$', '', 'g') AS t1, regexp_replace(tariff_reduced, '^\s+|\s+$', '', 'g') AS t2
    FROM last
)
SELECT school_year, grade,
       CASE WHEN regexp_full_match(t1, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(t1, '^([+-]?[0-9]+)', 1) || rpad(coalesce(regexp_extract(t1, '\.([0-9]+)$', 1), ''), 6, '0')[1:6] AS BIGINT) END AS cap,
       CASE WHEN regexp_full_match(t2, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(t2, '^([+-]?[0-9]+)', 1) || rpad(coalesce(regexp_extract(t2, '\.([0-9]+)$', 1), ''), 6, '0')[1:6] AS BIGINT) END AS cap_reduced,
       line_no
FROM parsed
