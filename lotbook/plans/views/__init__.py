"""Standard views of the trade log and common queries against them."""
