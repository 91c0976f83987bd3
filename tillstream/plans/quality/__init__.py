"""Data quality queries for the order feed and their reference SQL."""
