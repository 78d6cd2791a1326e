-- uses: trade_figures
WITH own AS (
    SELECT dayofweek(entry_date)::INT AS day_of_week_num, dayname(entry_date) AS day_of_week,
        count(*) FILTER (profit > 0) AS own_won, count(*) AS own_total
    FROM trade_figures WHERE trade_id IS NOT NULL GROUP BY ALL
), matched AS (
    SELECT dayofweek(partner.entry_date) AS day, count(*) FILTER (one.profit > 0) AS matched_won, count(*) AS matched_total
    FROM trade_figures AS one JOIN trade_figures AS partner USING (trade_id) GROUP BY ALL
)
SELECT own.*, matched_won, matched_total,
    (2000 * own_won + own_total) // (2 * own_total) / 10 AS own_win_rate,
    (2000 * matched_won + matched_total) // (2 * matched_total) / 10 AS matched_win_rate
FROM own JOIN matched ON day_of_week_num IS NOT DISTINCT FROM day
