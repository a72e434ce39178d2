"""Data quality jobs: audits, reconciliations, feed diagnostics, duplicate detection and purges."""
