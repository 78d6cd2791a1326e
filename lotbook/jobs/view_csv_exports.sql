-- uses: enriched_trades, monthly_return, win_rate_cumulative
SELECT 'enriched_trades' AS view_name,
    'trade_id;account_id;ticker;position_open;share_amount;purchase_price_total;entry_date;entry_price;'
    || 'initial_stop_loss;stop_loss_distance;adr_percent;sl_dist_adr_ratio;market_cap;cap_group;portfolio_risk;'
    || 'sell_shares_price_1;sell_shares_amount_1;sell_shares_date_1;partial_profit_1;'
    || 'sell_shares_price_2;sell_shares_amount_2;sell_shares_date_2;partial_profit_2;'
    || 'sell_shares_price_3;sell_shares_amount_3;sell_shares_date_3;partial_profit_3;'
    || 'money_at_risk;risk_reward_ratio;profit_total;trello_trade_review;setup_rating;setup_chart;sell_datetime' AS header,
    count(*) AS data_rows, min(trade_id)::VARCHAR AS first_value, max(trade_id)::VARCHAR AS last_value,
    coalesce(sum(profit_total), 0)::BIGINT AS control_total
FROM enriched_trades
UNION ALL
SELECT 'monthly_return', 'month_of_date;sum_profit_per_month', count(*), min(month_of_date), max(month_of_date),
    coalesce(sum(sum_profit_per_month), 0)::BIGINT
FROM monthly_return
UNION ALL
SELECT 'win_rate_cumulative',
    'trade_id;sell_shares_date_3;sell_datetime;trades_won;trades_total;win_rate_10_sma;win_rate_cumulative;row_num_in_window',
    count(*), min(trade_id)::VARCHAR, max(trade_id)::VARCHAR, coalesce(sum(trades_total), 0)::BIGINT
FROM win_rate_cumulative
