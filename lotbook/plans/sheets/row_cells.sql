-- The distinct records among the landed sheet rows.
SELECT DISTINCT * FROM sheet_rows WHERE row_no > 0
