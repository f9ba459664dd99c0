"""Data quality checks and audits for vendor files, service replies and stored bars."""
