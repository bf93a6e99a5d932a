"""Run history analysis based on the sync log."""
