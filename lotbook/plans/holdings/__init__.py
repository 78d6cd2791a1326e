"""Analyses of positions held over time."""
