"""Inputs: the raw tables, API responses, CSV files, the legacy site list and the sync log."""
