"""Load, validate and analyse manually maintained stock-trade logs with Apache Spark."""

__version__ = "0.1.0"
