"""Business reports and their reference SQL."""
