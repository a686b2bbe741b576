-- Approved requests settled per voucher in scan order while the balance keeps a 100000 reserve.
WITH RECURSIVE s AS (SELECT DISTINCT ON (scan_id) * FROM scans),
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
judged AS (
    SELECT r.*,
           CASE WHEN p.address IS NULL THEN 'no_policy'
                WHEN r.tx_type <> 'pay' THEN 'type'
                WHEN r.sender <> p.address THEN 'sender'
                WHEN r.receiver IS NULL OR NOT list_contains(p.receivers, r.receiver) THEN 'receiver'
                WHEN r.amount IS NULL OR r.amount > p.cap THEN 'amount'
                WHEN r.close_to IS NOT NULL THEN 'close_to'
                WHEN r.rekey_to IS NOT NULL THEN 'rekey_to'
                WHEN r.fee IS NULL OR r.fee > p.fee_limit THEN 'fee'
                ELSE 'ok' END AS verdict
    FROM requests r LEFT JOIN policy p ON p.address = r.sender
),
tx AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at) AS rn FROM ledger
    ) WHERE rn = 1
),
opening AS (
    SELECT payment.receiver AS sender, sum(payment.amount) AS funded FROM tx
    WHERE tx_type = 'pay' AND sender IN (SELECT sender FROM submissions WHERE origin = 'funding') GROUP BY 1
),
ordered AS (
    SELECT j.scan_id, j.sender, j.amount, j.fee, coalesce(o.funded, 0) AS opening,
           row_number() OVER (PARTITION BY j.sender ORDER BY j.scanned_at, j.scan_id) AS k
    FROM judged j LEFT JOIN opening o ON o.sender = j.sender WHERE j.verdict = 'ok'
),
fold(sender, k, scan_id, amount, fee, status, bal) AS (
    SELECT sender, k, scan_id, amount, fee,
           CASE WHEN opening - amount - fee >= 100000 THEN 'accepted' ELSE 'rejected' END,
           CASE WHEN opening - amount - fee >= 100000 THEN opening - amount - fee ELSE opening END
    FROM ordered WHERE k = 1
    UNION ALL
    SELECT o.sender, o.k, o.scan_id, o.amount, o.fee,
           CASE WHEN f.bal - o.amount - o.fee >= 100000 THEN 'accepted' ELSE 'rejected' END,
           CASE WHEN f.bal - o.amount - o.fee >= 100000 THEN f.bal - o.amount - o.fee ELSE f.bal END
    FROM fold f JOIN ordered o ON o.sender = f.sender AND o.k = f.k + 1
)
SELECT scan_id, sender, amount, fee, status, CAST(bal AS BIGINT) AS balance_after FROM fold
