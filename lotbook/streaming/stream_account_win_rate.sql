-- uses: account_win_rate_cumulative
SELECT account_id, trades_won, trades_total, exit_date AS last_exit_date, win_rate_cumulative AS win_rate, win_rate_10_sma
FROM account_win_rate_cumulative
QUALIFY exit_date = max(exit_date) OVER (PARTITION BY account_id)
