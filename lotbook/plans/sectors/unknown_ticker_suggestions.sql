-- uses: trade_figures
WITH traded AS (
    SELECT symbol, count(*) AS trades, count(DISTINCT account_id) AS accounts
    FROM trade_figures WHERE symbol IS NOT NULL GROUP BY symbol
), unknown AS (
    SELECT * FROM traded WHERE symbol NOT IN (SELECT ticker FROM stock_sectors)
), near AS (
    SELECT unknown.symbol, ticker
    FROM unknown JOIN stock_sectors ON abs(length(symbol) - length(ticker)) <= 1
    -- levenshtein counts bytes, so it only narrows the field; characters are compared below.
    WHERE levenshtein(symbol, ticker) <= 4 AND len([
        i FOR i IN range(1, greatest(length(symbol), length(ticker)) + 1)
        IF symbol[:i - 1] = ticker[:i - 1]
            AND symbol[i + (length(symbol) >= length(ticker))::INT:] = ticker[i + (length(ticker) >= length(symbol))::INT:]
    ]) > 0
)
SELECT unknown.*, count(ticker) AS candidates, first(ticker ORDER BY meant.trades DESC NULLS LAST, ticker) AS suggestion
FROM unknown LEFT JOIN near USING (symbol) LEFT JOIN traded AS meant ON meant.symbol = ticker
GROUP BY ALL
