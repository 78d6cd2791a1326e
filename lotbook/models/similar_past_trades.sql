WITH setups AS (
    SELECT trade_id, sell_datetime IS NOT DISTINCT FROM TIMESTAMP '1970-01-01' AS is_open,
        [ln(entry_price), ln(market_cap), ln(adr_percent), ln((entry_price - initial_stop_loss) / initial_stop_loss)] AS point
    FROM (SELECT * FROM trades WHERE trade_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY trade_id) = 1)
    WHERE 0 < initial_stop_loss AND initial_stop_loss < entry_price AND market_cap > 0 AND adr_percent > 0
), pairs AS (
    SELECT asking.trade_id, past.trade_id AS neighbour_trade_id, list_distance(asking.point, past.point) AS distance
    FROM setups AS asking JOIN setups AS past ON asking.is_open AND NOT past.is_open
)
SELECT trade_id, row_number() OVER (PARTITION BY trade_id ORDER BY distance, neighbour_trade_id)::INT AS place,
    neighbour_trade_id, distance
FROM pairs
QUALIFY place <= 5
