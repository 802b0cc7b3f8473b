"""Data quality and sensor health checks."""
