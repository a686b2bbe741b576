-- Operator entries: amount refused first (missing, unreadable, zero, negative), then an empty class name.
WITH s AS (SELECT DISTINCT ON (scan_id) scan_id, amount_text, class_name FROM scans),
t AS (SELECT scan_id, regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS x,
             regexp_replace(class_name, '^\s+|\s+$', '', 'g') AS class_name FROM s),
m AS (
    SELECT scan_id, class_name,
           CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract(x, '^([+-]?[0-9]+)', 1) || rpad(coalesce(regexp_extract(x, '\.([0-9]+)$', 1), ''), 6, '0')[1:6] AS BIGINT) END AS micro
    FROM t
)
SELECT scan_id, micro, class_name,
       CASE WHEN micro IS NULL OR micro <= 0 THEN 'amount' WHEN class_name IS NULL OR class_name = '' THEN 'class_name' END AS reason
FROM m
