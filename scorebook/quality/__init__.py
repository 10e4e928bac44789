"""Data quality audits and row count reconciliation for source feeds and tables."""
