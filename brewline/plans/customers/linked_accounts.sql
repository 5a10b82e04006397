WITH RECURSIVE uses AS (
    SELECT account, regexp_replace(ccnum, '\D', '', 'g') AS token
    FROM web_orders WHERE account IS NOT NULL AND length(token) = 16
    UNION
    SELECT account, ${normal_email} AS token
    FROM web_orders WHERE account IS NOT NULL AND contains(email, '@')
), reachable AS (
    SELECT account, account AS other FROM web_orders WHERE account IS NOT NULL
    UNION
    SELECT reachable.account, theirs.account
    FROM reachable
    JOIN uses AS ours ON ours.account = reachable.other
    JOIN uses AS theirs USING (token)
)
SELECT account, min(other) AS group_account, count(*) AS group_size
FROM reachable
GROUP BY account
