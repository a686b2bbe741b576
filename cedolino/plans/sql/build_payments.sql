-- Payment requests from kept scans that decode and pass the entry checks.
WITH s AS (SELECT DISTINCT ON (scan_id) * FROM scans),
p AS (SELECT *, string_split(payload, ',') AS parts FROM s),
b AS (
    SELECT *, len(parts) AS n, parts[1] AS blob, CASE WHEN len(parts) >= 2 THEN parts[2] END AS p_address, parts[4] AS fee_text,
           regexp_full_match(parts[1], '(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?') AS blob_ok
    FROM p
),
j AS (SELECT *, CASE WHEN blob_ok THEN try(decode(from_base64(replace(replace(blob, '-', '+'), '_', '/')))) END AS txt FROM b),
v AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js FROM j),
w AS (
    SELECT *,
           coalesce(json_type(js, '$.lsig.l') = 'VARCHAR' AND json_type(js, '$.lsig.sig') = 'VARCHAR' AND json_type(js, '$.sigkey') = 'VARCHAR', false) AS strings_ok,
           CASE WHEN json_type(js, '$.lsig.l') = 'VARCHAR' THEN json_extract_string(js, '$.lsig.l') END AS l_txt,
           CASE WHEN json_type(js, '$.lsig.sig') = 'VARCHAR' THEN json_extract_string(js, '$.lsig.sig') END AS sig_txt,
           CASE WHEN json_type(js, '$.sigkey') = 'VARCHAR' THEN json_extract_string(js, '$.sigkey') END AS key_txt
    FROM v
),
e AS (
    SELECT *,
           CASE WHEN n <> 4 THEN 'fields'
                WHEN NOT coalesce(blob_ok, false)
                     OR (l_txt IS NOT NULL AND NOT regexp_full_match(l_txt, '(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?'))
                     OR (sig_txt IS NOT NULL AND NOT regexp_full_match(sig_txt, '(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?'))
                     OR (key_txt IS NOT NULL AND NOT regexp_full_match(key_txt, '(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?')) THEN 'base64'
                WHEN NOT strings_ok THEN 'json'
                WHEN NOT coalesce(regexp_full_match(fee_text, '[0-9]+'), false) OR TRY_CAST(fee_text AS BIGINT) IS NULL THEN 'fee' END AS error
    FROM w
),
decoded AS (
    SELECT *,
           CASE WHEN error IS NULL THEN CAST(fee_text AS BIGINT) END AS d_fee,
           CASE WHEN error IS NULL THEN from_base64(replace(replace(l_txt, '-', '+'), '_', '/')) END AS d_program,
           CASE WHEN error IS NULL THEN from_base64(replace(replace(sig_txt, '-', '+'), '_', '/')) END AS d_signature,
           CASE WHEN error IS NULL THEN from_base64(replace(replace(key_txt, '-', '+'), '_', '/')) END AS d_sigkey
    FROM e
),
kept AS (
    SELECT * FROM (SELECT *, lag(payload) OVER (PARTITION BY session_id ORDER BY scanned_at, scan_id) AS prev FROM decoded)
    WHERE prev IS NULL OR prev <> payload
),
entries AS (
    SELECT *, regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS x, regexp_replace(class_name, '^\s+|\s+$', '', 'g') AS klass FROM kept
),
micro AS (
    SELECT *, CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN TRY_CAST(regexp_extract(x, '^([+-]?[0-9]+)', 1) || rpad(coalesce(regexp_extract(x, '\.([0-9]+)$', 1), ''), 6, '0')[1:6] AS BIGINT) END AS micro
    FROM entries
),
requests AS (
    SELECT scan_id, scanned_at, 'pay' AS tx_type, p_address AS sender, merchant AS receiver, micro AS amount, d_fee AS fee,
           'Class Name: ' || klass AS note, CAST(NULL AS VARCHAR) AS close_to, CAST(NULL AS VARCHAR) AS rekey_to
    FROM micro WHERE error IS NULL AND micro > 0 AND klass IS NOT NULL AND klass <> ''
)
SELECT * FROM requests
