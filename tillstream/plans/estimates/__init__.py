"""Approximate queries."""
