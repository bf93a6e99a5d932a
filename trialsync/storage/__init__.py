"""Outputs and persistent state: file sinks, state tables, watermarks and run records."""
