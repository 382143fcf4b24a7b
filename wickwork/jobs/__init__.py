"""Batch jobs that populate, repair and extend the stores."""
