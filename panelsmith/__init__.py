"""Build and maintain ticker-by-period panels of financial ratios for stock indexes with Spark."""
