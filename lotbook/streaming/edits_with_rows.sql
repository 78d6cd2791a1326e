-- The edits that show a row of a known trade.
SELECT * FROM trade_edits WHERE trade_id IS NOT NULL AND edit_kind <> 'delete'
