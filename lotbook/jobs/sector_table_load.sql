WITH accepted AS (
    SELECT *
    FROM sector_submissions ANTI JOIN stock_sectors USING (ticker)
    WHERE ticker IS NOT NULL AND sector IS NOT NULL AND industry IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY submitted_at, submission_id) = 1
)
SELECT *, NULL::BIGINT AS submission_id FROM stock_sectors
UNION ALL
SELECT (SELECT coalesce(max(stock_id), 0) FROM stock_sectors) + row_number() OVER (ORDER BY submitted_at, submission_id),
    ticker, sector, industry, submission_id
FROM accepted
