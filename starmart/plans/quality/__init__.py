"""Data-quality checks of the raw feeds before and around the load."""
