"""Models of prices, listings and clients, trained and applied as Spark jobs."""
