"""Serving layer queries and their reference SQL."""
