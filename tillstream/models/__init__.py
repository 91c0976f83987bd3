"""Models trained on order history: forecasts, recommendations, segmentation and repeat-purchase probability."""
