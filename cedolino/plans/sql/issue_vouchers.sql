-- Scannable payload per voucher address from its current signed program.
WITH signed AS (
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
SELECT address, payload, status FROM vouchers
