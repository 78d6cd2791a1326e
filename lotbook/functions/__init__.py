"""Shared column expressions for core definitions such as cell types, profit, symbol and month."""
