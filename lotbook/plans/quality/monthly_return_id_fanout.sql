-- uses: trade_figures
WITH own AS (
    SELECT close_month, count(*) AS closed_rows, sum(profit)::BIGINT AS own_profit
    FROM trade_figures WHERE closed GROUP BY ALL
), matched AS (
    SELECT one.close_month, count(*) AS pairs, sum(partner.profit)::BIGINT AS profit
    FROM trade_figures AS one JOIN trade_figures AS partner USING (trade_id) WHERE one.closed GROUP BY ALL
)
SELECT own.close_month AS month_of_date, closed_rows, own_profit, coalesce(pairs, 0) AS matched_rows,
    coalesce(profit, 0) AS matched_profit, matched_profit - own_profit AS distortion
FROM own LEFT JOIN matched ON own.close_month IS NOT DISTINCT FROM matched.close_month
