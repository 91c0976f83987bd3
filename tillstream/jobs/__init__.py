"""Batch jobs that read and update the archive and the stores."""
