-- Per-student outcome of the issuing run for 2627.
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
signed AS (
    SELECT *,
           regexp_full_match(program_b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
           AND regexp_full_match(sig_b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
           AND regexp_full_match(sigkey_b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') AS b64_ok
    FROM signed_programs
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY address ORDER BY signed_at DESC, program_b64 DESC) AS rk FROM signed
    ) WHERE rk = 1
),
issued AS (
    SELECT address, from_base64(program_b64) AS i_program, from_base64(sig_b64) AS i_signature, from_base64(sigkey_b64) AS i_sigkey
    FROM latest WHERE coalesce(b64_ok, false)
),
vouchers AS (
    SELECT address,
           CASE WHEN coalesce(b64_ok, false) THEN
               replace(replace(to_base64(encode(
                   '{"lsig": {"l": "' || replace(replace(to_base64(from_base64(program_b64)), '+', '-'), '/', '_')
                   || '", "sig": "' || replace(replace(to_base64(from_base64(sig_b64)), '+', '-'), '/', '_')
                   || '"}, "sigkey": "' || replace(replace(to_base64(from_base64(sigkey_b64)), '+', '-'), '/', '_') || '"}')), '+', '-'), '/', '_')
               || ',' || address || ',1000000,1000' END AS payload,
           CASE WHEN coalesce(b64_ok, false) THEN 'ok' ELSE 'bad_signature' END AS status
    FROM latest
)
SELECT e.student_id, e.address, e.status,
       CASE WHEN e.status = 'ok' THEN e.raw_cap + 110000 END AS funding_amount,
       CASE WHEN e.status = 'ok' THEN coalesce(v.status, 'none') END AS voucher
FROM ent e LEFT JOIN vouchers v ON v.address = e.address
