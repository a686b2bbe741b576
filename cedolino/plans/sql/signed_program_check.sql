-- Each supplied signing checked for base64, sizes, known address and supersession.
WITH d AS (
    SELECT *,
           regexp_full_match(program_b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
           AND regexp_full_match(sig_b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
           AND regexp_full_match(sigkey_b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') AS ok
    FROM signed_programs
)
SELECT address, signed_at,
       CASE WHEN regexp_full_match(program_b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            THEN CAST(octet_length(from_base64(program_b64)) AS INTEGER) END AS program_bytes,
       CASE WHEN NOT coalesce(ok, false) THEN 'bad_base64'
            WHEN octet_length(from_base64(sig_b64)) <> 64 OR octet_length(from_base64(sigkey_b64)) <> 32 THEN 'bad_length'
            WHEN address NOT IN (SELECT address FROM student_accounts WHERE address IS NOT NULL) THEN 'unknown_address'
            WHEN signed_at < (SELECT max(s2.signed_at) FROM signed_programs s2 WHERE s2.address = d.address) THEN 'superseded'
            ELSE 'current' END AS status
FROM d
