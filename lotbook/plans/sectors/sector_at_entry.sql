-- uses: trade_figures, cleaned_submissions
SELECT trade_id, account_id, t.symbol, entry_date, submission_id, sector
FROM trade_figures AS t
LEFT JOIN LATERAL (
    SELECT submission_id, sector
    FROM cleaned_submissions AS s
    WHERE s.symbol = t.symbol AND sector IS NOT NULL AND submitted_at::DATE <= t.entry_date
    ORDER BY submitted_at DESC, submission_id DESC
    LIMIT 1
) ON true
