-- uses: trade_figures, merged_trade_figures
SELECT close_month AS month_of_date,
    count(*) FILTER (NOT edited) AS trades_before, coalesce(sum(profit) FILTER (NOT edited), 0)::BIGINT AS profit_before,
    count(*) FILTER (edited) AS trades_after, coalesce(sum(profit) FILTER (edited), 0)::BIGINT AS profit_after,
    trades_before <> trades_after OR profit_before <> profit_after AS restated
FROM (SELECT *, false AS edited FROM trade_figures UNION ALL SELECT *, true FROM merged_trade_figures)
WHERE closed
GROUP BY close_month
