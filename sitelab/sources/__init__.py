"""Reading and writing the sampling database's tables."""
