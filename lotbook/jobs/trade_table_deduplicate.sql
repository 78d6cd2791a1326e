SELECT *
FROM (SELECT DISTINCT * FROM trades WHERE trade_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY trade_id) = 1
