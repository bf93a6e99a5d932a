"""The person sync, its polling rules, and reports on study staff."""
