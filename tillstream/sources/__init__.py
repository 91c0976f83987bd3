"""Data sources and sinks: topics, the raw archive and the published stores."""
