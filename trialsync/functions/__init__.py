"""Column expressions for strings, timestamps, CSV, Python literals and record-level rules."""
