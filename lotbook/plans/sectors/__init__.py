"""Analyses of trades enriched with sector data."""
