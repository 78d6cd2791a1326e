-- uses: dated_positions
WITH dates AS (
    SELECT account_id, entered AS change_date FROM dated_positions
    UNION SELECT account_id, exit_date FROM dated_positions WHERE closed
)
SELECT account_id, change_date, count(*) FILTER (entered = change_date) AS entries,
    count(*) FILTER (exit_date = change_date) AS exits,
    count(*) FILTER (NOT closed OR exit_date > change_date) AS positions,
    coalesce(sum(portfolio_risk) FILTER (NOT closed OR exit_date > change_date), 0)::DECIMAL(28, 4) AS total_risk
FROM dates JOIN dated_positions USING (account_id)
WHERE entered <= change_date
GROUP BY account_id, change_date
