"""Readers and writers: Parquet tables, spreadsheet responses, cell files, CSV and JDBC."""
