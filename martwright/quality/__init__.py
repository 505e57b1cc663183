"""Data quality checks for each build, and audits for diagnosing check failures."""
