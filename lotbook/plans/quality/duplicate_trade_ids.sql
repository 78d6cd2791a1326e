SELECT trade_id, count(*) AS row_count, count(DISTINCT trades) AS versions, count(DISTINCT account_id) AS accounts,
    CASE WHEN trade_id IS NULL THEN 'missing_id' WHEN versions = 1 THEN 'exact_repeat' ELSE 'conflict' END AS problem
FROM trades
GROUP BY trade_id
HAVING trade_id IS NULL OR count(*) > 1
