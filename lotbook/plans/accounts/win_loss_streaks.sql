-- uses: trade_figures
WITH numbered AS (
    SELECT account_id, profit > 0 AS won,
        row_number() OVER (PARTITION BY account_id ORDER BY sell_datetime, trade_id NULLS LAST, profit > 0) AS place
    FROM trade_figures
    WHERE closed AND year(sell_datetime) >= 1900
), runs AS (
    SELECT account_id, won, count(*) AS size, max(place) AS ends_at
    FROM (SELECT *, place - row_number() OVER (PARTITION BY account_id, won ORDER BY place) AS run FROM numbered)
    GROUP BY account_id, won, run
)
SELECT account_id, sum(size)::BIGINT AS trades, count(*) AS streaks,
    coalesce(max(size) FILTER (won), 0) AS longest_win_streak,
    coalesce(max(size) FILTER (NOT won), 0) AS longest_loss_streak,
    arg_max(CASE WHEN won THEN size ELSE -size END, ends_at) AS current_streak
FROM runs
GROUP BY account_id
