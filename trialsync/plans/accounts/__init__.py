"""User accounts across both systems."""
