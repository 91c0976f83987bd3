"""Raw archive queries and their reference SQL."""
