"""Live counter queries and their reference SQL."""
