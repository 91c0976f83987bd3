"""Streaming queries over typed orders and their reference SQL."""
