-- uses: trade_figures
SELECT held_on, count(ticker) FILTER (held_on <= sell_shares_date_3) AS positions,
    count(DISTINCT ticker) FILTER (held_on <= sell_shares_date_3) AS distinct_tickers,
    count(ticker) FILTER (held_on <= sell_shares_date_3 OR NOT closed) AS positions_with_open
FROM (SELECT DISTINCT entry_date AS held_on FROM trades) JOIN trade_figures ON entry_date <= held_on
GROUP BY held_on
