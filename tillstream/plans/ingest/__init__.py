"""Queries that publish, decode and archive orders, and their reference SQL."""
