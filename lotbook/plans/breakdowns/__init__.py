"""Results across all accounts, broken down by trade attribute."""
