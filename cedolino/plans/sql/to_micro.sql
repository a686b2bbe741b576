-- Typed whole-unit amounts to exact micro-units, truncated; null when not a plain decimal number.
WITH s AS (SELECT DISTINCT ON (scan_id) scan_id, amount_text FROM scans),
t AS (SELECT scan_id, amount_text, regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS x FROM s)
SELECT scan_id, amount_text,
       CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(x, '^([+-]?[0-9]+)', 1) || rpad(coalesce(regexp_extract(x, '\.([0-9]+)$', 1), ''), 6, '0')[1:6] AS BIGINT) END AS micro
FROM t
