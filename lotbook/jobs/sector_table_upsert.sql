-- uses: cleaned_submissions
WITH latest AS (
    SELECT *
    FROM cleaned_submissions
    WHERE symbol IS NOT NULL AND sector IS NOT NULL AND industry IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY submitted_at DESC, submission_id DESC) = 1
)
SELECT
    coalesce(stock_id, (SELECT coalesce(max(stock_id), 0) FROM stock_sectors)
        + row_number() OVER (PARTITION BY stock_id ORDER BY submitted_at, submission_id)) AS stock_id,
    coalesce(ticker, symbol) AS ticker, coalesce(latest.sector, stored.sector) AS sector,
    coalesce(latest.industry, stored.industry) AS industry,
    CASE WHEN stored.ticker IS NULL THEN 'inserted'
        WHEN latest.sector <> stored.sector OR latest.industry <> stored.industry THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM stock_sectors AS stored FULL JOIN latest ON ticker = symbol
