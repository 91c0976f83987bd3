"""Machine learning queries over the order history."""
