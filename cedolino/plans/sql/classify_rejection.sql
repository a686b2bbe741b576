-- Rejected submissions classified for the operator.
WITH s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY submitted_at DESC) AS rn FROM submissions WHERE error IS NOT NULL
    ) WHERE rn = 1
)
SELECT txn_id, origin,
       CASE WHEN contains(error, 'invalid :') THEN 'invalid'
            WHEN contains(error, 'overspend') AND contains(error, 'tried to spend') THEN 'overspend' ELSE 'other' END AS class,
       CASE WHEN contains(error, 'invalid :') THEN regexp_replace(error[strpos(error, 'invalid :') + 9:], '^\s+|\s+$', '', 'g')
            WHEN contains(error, 'overspend') AND contains(error, 'tried to spend')
            THEN 'overspend. Tried to spend: ' || regexp_replace(error[strpos(error, 'tried to spend') + 14:], '^\s+|\s+$', '', 'g')
            ELSE error END AS message,
       CASE WHEN contains(error, 'invalid :') THEN 'check amount and receiver'
            WHEN contains(error, 'overspend') AND contains(error, 'tried to spend') THEN 'check balance' END AS hint
FROM s
