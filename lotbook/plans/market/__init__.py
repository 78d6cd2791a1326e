"""Trade analytics based on daily prices from a market data feed."""
