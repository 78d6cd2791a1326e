WITH checked AS (
    SELECT submission_id, ticker,
        first(submission_id) OVER (PARTITION BY ticker ORDER BY submitted_at, submission_id) AS first_id,
        ticker IS NULL AS ticker_null, sector IS NULL AS sector_null, industry IS NULL AS industry_null,
        ticker IN (SELECT ticker FROM stock_sectors) AS ticker_in_table,
        ticker IS NOT NULL AND first_id <> submission_id AS ticker_repeated
    FROM (SELECT DISTINCT * FROM sector_submissions)
)
SELECT submission_id, violation, ticker, CASE WHEN violation = 'ticker_repeated' THEN first_id END AS first_submission_id
FROM checked UNPIVOT (broken FOR violation IN (ticker_null, sector_null, industry_null, ticker_in_table, ticker_repeated))
WHERE broken
