"""Read-only analyses. Each takes DataFrames and returns one; its run_ function loads them from a data directory."""
