-- uses: trade_figures
WITH checked AS (
    SELECT trade_id, account_id,
        share_amount <= 0 AS shares_not_positive,
        initial_stop_loss >= entry_price AS stop_not_below_entry,
        sold > share_amount AS oversold,
        closed AND sold < share_amount AS closed_with_shares_left,
        (sell_shares_price_1 IS NULL) <> (sell_shares_amount_1 IS NULL)
            OR (sell_shares_price_2 IS NULL) <> (sell_shares_amount_2 IS NULL)
            OR (sell_shares_price_3 IS NULL) <> (sell_shares_amount_3 IS NULL) AS half_filled_leg,
        (year(sell_shares_date_1) >= 1900 AND sell_shares_date_1 < entered)
            OR (year(sell_shares_date_2) >= 1900 AND sell_shares_date_2 < entered)
            OR exited < entered AS sold_before_entry,
        closed AND exited IS NULL AS closed_without_exit_date,
        closed AND year(sell_datetime) >= 1900 AND sell_datetime::DATE <> exited AS close_day_mismatch
    FROM trade_figures
)
SELECT trade_id, account_id, rule_name
FROM checked UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (trade_id, account_id))))
WHERE broken
