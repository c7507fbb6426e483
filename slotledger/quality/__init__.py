"""Data quality tests that gate publication, and reports on issues to fix in source systems."""
