-- uses: trade_figures
-- The trades whose time of holding is known; exit_date is null while they are open.
SELECT *, CASE WHEN closed THEN exited END AS exit_date
FROM trade_figures
WHERE entered IS NOT NULL AND (NOT closed OR exited >= entered)
