"""Account-level metrics."""
