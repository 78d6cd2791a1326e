"""Fitted models and numerical estimates over the trade log."""
