-- Students entitled in 2627 who cannot pay yet, with every reason.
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
lines AS (
    SELECT path, list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS ls FROM policy_files
),
params AS (
    SELECT path,
           CASE WHEN list_position(ls, 'txn Sender') > 0 AND starts_with(ls[list_position(ls, 'txn Sender') + 1], 'addr ')
                THEN ls[list_position(ls, 'txn Sender') + 1][6:] END AS address,
           list_transform(
               list_filter(list_transform(ls, lambda x, i: CASE WHEN x = 'txn Receiver' THEN ls[i + 1] END), lambda y: starts_with(y, 'addr ')),
               lambda z: z[6:]) AS receivers,
           CASE WHEN list_position(ls, 'txn Amount') > 0 AND starts_with(ls[list_position(ls, 'txn Amount') + 1], 'int ')
                THEN TRY_CAST(ls[list_position(ls, 'txn Amount') + 1][5:] AS BIGINT) END AS cap,
           CASE WHEN list_position(ls, 'txn Fee') > 0 AND starts_with(ls[list_position(ls, 'txn Fee') + 1], 'int ')
                THEN TRY_CAST(ls[list_position(ls, 'txn Fee') + 1][5:] AS BIGINT) END AS fee_limit
    FROM lines
),
parsed AS (
    SELECT path, address, coalesce(receivers, []) AS receivers, cap, fee_limit,
           coalesce(address IS NOT NULL AND cap IS NOT NULL AND fee_limit IS NOT NULL AND len(receivers) > 0
                    AND path = 'policies/stud' || address || '.teal', false) AS valid
    FROM params
),
best AS (SELECT address, arg_max(path, path) AS path FROM parsed WHERE valid GROUP BY address),
policy AS (SELECT p.* FROM parsed p JOIN best b ON b.path = p.path),
usable AS (
    SELECT DISTINCT address FROM signed WHERE coalesce(b64_ok, false) AND octet_length(from_base64(sig_b64)) = 64
),
r AS (
    SELECT e.student_id, e.address,
           list_sort(list_filter([
               CASE WHEN e.status <> 'ok' THEN e.status END,
               CASE WHEN e.address IS NOT NULL AND e.address NOT IN (SELECT address FROM usable) THEN 'no_program' END,
               CASE WHEN e.address IS NOT NULL AND e.address NOT IN (SELECT address FROM policy WHERE address IS NOT NULL) THEN 'no_policy' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM ent e
)
SELECT student_id, address, reasons FROM r WHERE len(reasons) > 0
