"""Models trained and applied on Spark."""
