"""Ingestion and validation of paginated API responses."""
