"""Creating studies in CDMS: requests, delivery and reconciliation."""
