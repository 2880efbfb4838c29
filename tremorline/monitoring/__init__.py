"""Health reports for the external services and the raw layer."""
