-- A trial payment of 1000 to the first allowed bookshop of every valid policy.
WITH lines AS (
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
policy AS (SELECT p.* FROM parsed p JOIN best b ON b.path = p.path)
SELECT address, receivers[1] AS receiver,
       CASE WHEN receivers[1] IS NULL THEN 'receiver' WHEN 1000 > cap THEN 'amount' WHEN 1000 > fee_limit THEN 'fee' ELSE 'ok' END AS verdict
FROM policy
