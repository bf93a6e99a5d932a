"""Ingestion, validation and handoff of user-import templates."""
