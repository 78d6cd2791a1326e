"""Convert raw spreadsheet cells to typed trades and run ingestion quality checks."""
