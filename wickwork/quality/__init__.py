"""Data quality checks for missing, malformed, invalid and anomalous records."""
