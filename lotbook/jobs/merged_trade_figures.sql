-- uses: trade_edits_merge as trades, trade_figures
SELECT * FROM trade_figures
