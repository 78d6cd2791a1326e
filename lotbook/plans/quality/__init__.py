"""Data quality checks for rows in the stored trade log that distort metrics."""
