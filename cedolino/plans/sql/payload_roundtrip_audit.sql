-- Scanned vouchers compared with the one issued for their address.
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
variants AS (
    SELECT p_address AS address, d_program AS program, d_signature AS signature, d_sigkey AS sigkey, count(DISTINCT scan_id) AS scans
    FROM decoded WHERE error IS NULL GROUP BY ALL
),
joined AS (
    SELECT coalesce(v.address, i.address) AS address, v.program, v.signature, v.sigkey, v.scans, i.i_program, i.i_signature, i.i_sigkey,
           v.address IS NULL AS no_variant, i.address IS NULL AS no_issue
    FROM variants v FULL OUTER JOIN issued i ON i.address = v.address
),
diffed AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN program <> i_program THEN 'program' END,
        CASE WHEN signature <> i_signature THEN 'signature' END,
        CASE WHEN sigkey <> i_sigkey THEN 'sigkey' END], lambda x: x IS NOT NULL)) AS diff
    FROM joined
)
SELECT address,
       CASE WHEN no_variant THEN 'not_scanned' WHEN no_issue THEN 'not_issued' WHEN len(diff) = 0 THEN 'match' ELSE 'differs' END AS state,
       CASE WHEN NOT no_variant AND NOT no_issue AND len(diff) > 0 THEN diff ELSE CAST([] AS VARCHAR[]) END AS differing,
       coalesce(scans, 0) AS scans
FROM diffed
