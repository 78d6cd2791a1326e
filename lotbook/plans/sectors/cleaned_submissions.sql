-- Distinct submissions with outer spaces trimmed and empty texts as null.
SELECT DISTINCT submission_id, submitted_at,
    nullif(translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS symbol,
    nullif(trim(sector, ' '), '') AS sector, nullif(trim(industry, ' '), '') AS industry
FROM sector_submissions
